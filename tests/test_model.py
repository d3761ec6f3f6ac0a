from rowsmith.operators import model

W_DDL = "run_id bigint, epoch int, layer int, kind string, i int, j int, value double"


def test_completeness_counts_missing_extra_repeated_conflicting(spark):
    runs = spark.createDataFrame([(1, [2, 1])], "run_id bigint, layer_sizes array<int>")
    rows = [
        (1, 0, 1, "W", 0, 0, 0.5),
        (1, 0, 1, "W", 0, 0, 0.5),
        (1, 0, 1, "b", 0, 0, 0.1),
        (1, 0, 1, "b", 0, 0, 0.2),
        (1, 0, 2, "W", 0, 0, 1.0),
        (2, 0, 1, "W", 0, 0, 1.0),
    ]
    weights = spark.createDataFrame(rows, W_DDL)
    got = {r["run_id"]: r.asDict() for r in model.checkpoint_completeness(weights, runs).collect()}
    one = got[1]
    assert (one["expected"], one["distinct_params"], one["missing"], one["extra"], one["repeated"], one["conflicting"]) == (3, 3, 1, 1, 2, 1)
    assert one["complete"] is False
    assert got[2]["expected"] is None and got[2]["complete"] is False


def test_weight_norms(spark):
    rows = [(1, 0, 1, "W", 0, 0, 3.0), (1, 0, 1, "W", 0, 0, 3.0), (1, 0, 1, "W", 0, 1, -4.0), (1, 0, 1, "b", 0, 0, 1.0)]
    r = model.weight_norms(spark.createDataFrame(rows, W_DDL)).first()
    assert (r["sum_sq_w"], r["sum_sq_b"], r["max_abs"], r["params"]) == (25.0, 1.0, 4.0, 3)
