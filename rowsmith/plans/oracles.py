"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the project's tables, registered as views
under their own names. The tests run it in DuckDB and compare it with the Spark job.
The SQL states the rules directly (grouping by the parsed pixel list itself, for
example) rather than mirroring the Spark plan.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def parsed(x: str) -> str:
    """A cell as a double: trimmed ASCII decimal or inf/infinity, else NULL."""
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN CAST({x} AS DOUBLE) "
        rf"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) + 0.0 "
        f"WHEN regexp_full_match(lower({t}), '[+-]?inf(inity)?') "
        f"THEN CASE WHEN starts_with({t}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END)"
    )


PARSED_ROWS = f"""
parsed AS (
    SELECT row_id, writer_id, {parsed('label_text')} AS label, list_transform(cells, lambda c: {parsed('c')}) AS f
    FROM digit_rows WHERE len(cells) = 784
)"""

FLAGGED_ROWS = PARSED_ROWS + """,
groups AS (
    SELECT f, min(row_id) AS first_row_id, min(label) AS lo, max(label) AS hi FROM parsed GROUP BY f
),
flagged AS (
    SELECT p.row_id, p.writer_id, p.label,
        (p.label IS NULL OR len(list_filter(p.f, lambda x: x IS NULL)) > 0) AS missing,
        len(list_filter(p.f, lambda x: x < 0 OR x > 255)) > 0 AS out_of_range,
        NOT coalesce(p.label IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9), false) AS bad_label,
        coalesce(g.lo < g.hi, false) AS conflict,
        NOT coalesce(g.lo < g.hi, false) AND p.row_id > g.first_row_id AS duplicate,
        p.f
    FROM parsed p JOIN groups g ON p.f IS NOT DISTINCT FROM g.f
)"""

REJECTED_WITH_REASONS_SQL = f"""
WITH {FLAGGED_ROWS}
SELECT row_id, missing, out_of_range, bad_label, conflict, duplicate FROM flagged
WHERE missing OR out_of_range OR bad_label OR conflict OR duplicate
"""

REJECT_DIGITS_SQL = f"""
WITH {FLAGGED_ROWS}
SELECT row_id, CAST(label AS INTEGER) AS label, f AS features FROM flagged
WHERE NOT (missing OR out_of_range OR bad_label OR conflict OR duplicate)
"""

REJECTION_BY_CLASS_SQL = f"""
WITH {FLAGGED_ROWS}
SELECT label, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE NOT (missing OR out_of_range OR bad_label OR conflict OR duplicate)) AS BIGINT) AS kept,
    CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE out_of_range) AS BIGINT) AS out_of_range,
    CAST(count(*) FILTER (WHERE bad_label) AS BIGINT) AS bad_label,
    CAST(count(*) FILTER (WHERE conflict) AS BIGINT) AS conflict,
    CAST(count(*) FILTER (WHERE duplicate) AS BIGINT) AS duplicate
FROM flagged GROUP BY label
"""

# Per writer: received, kept, kept share and each reason, with the writer's handle.
REJECTION_BY_WRITER_SQL = f"""
WITH {FLAGGED_ROWS},
per_writer AS (
    SELECT writer_id, CAST(count(*) AS BIGINT) AS rows,
        CAST(count(*) FILTER (WHERE NOT (missing OR out_of_range OR bad_label OR conflict OR duplicate)) AS BIGINT) AS kept,
        CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS missing,
        CAST(count(*) FILTER (WHERE out_of_range) AS BIGINT) AS out_of_range,
        CAST(count(*) FILTER (WHERE bad_label) AS BIGINT) AS bad_label,
        CAST(count(*) FILTER (WHERE conflict) AS BIGINT) AS conflict,
        CAST(count(*) FILTER (WHERE duplicate) AS BIGINT) AS duplicate
    FROM flagged GROUP BY writer_id
)
SELECT p.writer_id, w.handle, p.rows, p.kept, p.kept / p.rows AS kept_share,
    p.missing, p.out_of_range, p.bad_label, p.conflict, p.duplicate
FROM per_writer p LEFT JOIN writers w ON p.writer_id = w.writer_id
"""

ROW_FLAGS_SQL = f"""
WITH {FLAGGED_ROWS}
SELECT row_id, missing, out_of_range, bad_label FROM flagged
"""

QUARANTINE_MALFORMED_LINES_SQL = """
SELECT row_id, file_id, line_no, CAST(len(cells) AS INTEGER) AS n_cells,
    CASE WHEN len(cells) < 784 THEN 'short' ELSE 'long' END AS reason
FROM digit_rows WHERE len(cells) <> 784
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
    CAST((SELECT count(*) FROM (SELECT DISTINCT label_text, cells FROM digit_rows)) AS BIGINT) AS distinct_rows,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT label_text, cells FROM digit_rows)) AS BIGINT) AS duplicate_rows
FROM digit_rows
"""

INVALID_LABEL_COUNTS_SQL = f"""
SELECT label_text, CAST(count(*) AS BIGINT) AS rows FROM digit_rows
WHERE label_text IS NOT NULL AND NOT coalesce({parsed('label_text')} IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9), false)
GROUP BY label_text ORDER BY rows DESC, label_text
"""

# The clean metric log: one row per (run, epoch), the largest attempt; copies collapse.
CLEAN_LOG = """
clean AS (
    SELECT DISTINCT ON (run_id, epoch) * FROM epoch_log ORDER BY run_id, epoch, attempt DESC
)"""

TIMING_SUMMARY_SQL = f"""
WITH {CLEAN_LOG}
SELECT run_id, CAST(count(*) AS BIGINT) AS epochs, sum(epoch_seconds) AS total_seconds,
    avg(epoch_seconds) AS mean_seconds, min(epoch_seconds) AS min_seconds, max(epoch_seconds) AS max_seconds
FROM clean GROUP BY run_id
"""

RUN_RESULTS_ROWS = CLEAN_LOG + """,
j AS (
    SELECT c.*, r.target_accuracy, r.target_on FROM clean c JOIN train_runs r USING (run_id)
),
last AS (
    SELECT DISTINCT ON (run_id) run_id, epoch, loss, train_accuracy, dev_accuracy, elapsed_seconds
    FROM j ORDER BY run_id, epoch DESC
),
reach AS (
    SELECT run_id, min(epoch) AS reached_epoch FROM j
    WHERE target_accuracy IS NOT NULL AND (
        (target_on = 'train' AND train_accuracy >= target_accuracy) OR
        (target_on = 'dev' AND dev_accuracy >= target_accuracy))
    GROUP BY run_id
),
run_results AS (
    SELECT l.run_id, CAST(l.epoch AS INTEGER) AS last_epoch,
        CAST((SELECT count(*) FROM j WHERE j.run_id = l.run_id) AS BIGINT) AS epochs_logged,
        l.loss AS final_loss, l.train_accuracy AS final_train_accuracy, l.dev_accuracy AS final_dev_accuracy,
        l.elapsed_seconds AS total_seconds, r.reached_epoch IS NOT NULL AS reached,
        CAST(r.reached_epoch AS INTEGER) AS reached_epoch
    FROM last l LEFT JOIN reach r USING (run_id)
)"""

RUN_RESULTS_SQL = f"""
WITH {RUN_RESULTS_ROWS}
SELECT * FROM run_results
"""

WEIGHT_NORMS_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_weights)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, CAST(layer AS INTEGER) AS layer,
    coalesce(sum(value * value) FILTER (WHERE kind = 'W'), 0.0) AS sum_sq_w,
    coalesce(sum(value * value) FILTER (WHERE kind = 'b'), 0.0) AS sum_sq_b,
    max(abs(value)) AS max_abs,
    CAST(count(DISTINCT (kind, i, j)) AS BIGINT) AS params
FROM d GROUP BY run_id, epoch, layer
"""

CLEANING_SUMMARY_SQL = f"""
WITH rows AS (SELECT * FROM digit_rows WHERE len(cells) = 784),
firsts AS (SELECT label_text, cells, min(row_id) AS row_id FROM rows GROUP BY label_text, cells),
lab AS (SELECT {parsed('label_text')} AS label FROM firsts)
SELECT CAST((SELECT count(*) FROM rows) AS BIGINT) AS original_rows,
    CAST((SELECT count(*) FROM rows) - count(*) AS BIGINT) AS duplicates_removed,
    CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS no_label_removed,
    CAST(count(*) FILTER (WHERE label IS NOT NULL AND (label < 0 OR label > 9)) AS BIGINT) AS label_range_removed,
    CAST(count(*) FILTER (WHERE label BETWEEN 0 AND 9) AS BIGINT) AS cleaned_rows,
    CAST((SELECT count(*) FROM rows) - count(*) FILTER (WHERE label BETWEEN 0 AND 9) AS BIGINT) AS dropped_rows
FROM lab
"""

BEST_CHECKPOINT_EPOCH_SQL = f"""
WITH {CLEAN_LOG},
best AS (
    SELECT DISTINCT ON (run_id) run_id, epoch, dev_accuracy FROM clean WHERE dev_accuracy > 0
    ORDER BY run_id, dev_accuracy DESC, epoch
),
last AS (
    SELECT DISTINCT ON (run_id) run_id, epoch, dev_accuracy FROM clean ORDER BY run_id, epoch DESC
)
SELECT l.run_id, CAST(coalesce(b.epoch, l.epoch) AS INTEGER) AS best_epoch,
    CASE WHEN b.run_id IS NULL THEN l.dev_accuracy ELSE b.dev_accuracy END AS best_dev_accuracy,
    b.run_id IS NOT NULL AS improved
FROM last l LEFT JOIN best b USING (run_id)
"""

# Tokens a CSV reader reads as missing values, compared exactly.
MISSING_TOKENS_SQL = (
    "'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', "
    "'#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)


def audit_missing(x: str) -> str:
    """A raw cell is missing when null, blank or a missing token."""
    return f"({x} IS NULL OR regexp_full_match({x}, '\\s*') OR {x} IN ({MISSING_TOKENS_SQL}))"


# Well-formed lines, one row per pixel cell with its 0-based position.
CELLS = """
cells AS (
    SELECT unnest(range(784)) AS pos, unnest(cells) AS c FROM digit_rows WHERE len(cells) = 784
)"""

CLEAN_EPOCH_LOG_SQL = """
SELECT DISTINCT ON (run_id, epoch) run_id, epoch, attempt, loss, train_accuracy, dev_accuracy, epoch_seconds,
    elapsed_seconds, learning_rate, timezone('UTC', logged_at) AS logged_at
FROM epoch_log ORDER BY run_id, epoch, attempt DESC
"""

RUNNING_EPOCH_TIME_SQL = f"""
WITH {CLEAN_LOG}
SELECT run_id, epoch, epoch_seconds,
    avg(epoch_seconds) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS running_mean
FROM clean
"""

RUN_EFFICIENCY_SQL = f"""
WITH {RUN_RESULTS_ROWS}
SELECT rr.run_id,
    CASE WHEN t.max_epochs <> 0 THEN rr.total_seconds / t.max_epochs END AS seconds_per_epoch,
    CASE WHEN rr.total_seconds <> 0 THEN rr.final_dev_accuracy / rr.total_seconds END AS dev_per_second
FROM run_results rr JOIN train_runs t USING (run_id)
"""

BEST_RUNS_SQL = f"""
WITH {RUN_RESULTS_ROWS},
r AS (SELECT rr.*, t.experiment, t.submitted_at FROM run_results rr JOIN train_runs t USING (run_id)),
cand AS (
    SELECT experiment, 'fastest' AS metric, run_id, total_seconds AS value, total_seconds AS rank_key, submitted_at FROM r
    UNION ALL SELECT experiment, 'best_dev', run_id, final_dev_accuracy, -final_dev_accuracy, submitted_at FROM r
    UNION ALL SELECT experiment, 'lowest_loss', run_id, final_loss, final_loss, submitted_at FROM r
    UNION ALL SELECT experiment, 'best_train', run_id, final_train_accuracy, -final_train_accuracy, submitted_at FROM r
)
SELECT DISTINCT ON (experiment, metric) experiment, metric, run_id, value FROM cand
WHERE value IS NOT NULL AND isfinite(value)
ORDER BY experiment, metric, rank_key, submitted_at, run_id
"""

LEARNING_CURVES_SQL = f"""
WITH {CLEAN_LOG}
SELECT run_id, epoch, 'train_accuracy' AS metric, train_accuracy * 100 AS value FROM clean
UNION ALL SELECT run_id, epoch, 'dev_accuracy', dev_accuracy * 100 FROM clean WHERE dev_accuracy IS NOT NULL
UNION ALL SELECT run_id, epoch, 'loss', loss FROM clean
UNION ALL SELECT run_id, epoch, 'elapsed_seconds', elapsed_seconds FROM clean
"""

ARCHITECTURE_GRID_SQL = f"""
WITH {RUN_RESULTS_ROWS}
SELECT rr.run_id, CAST(len(t.layer_sizes) - 2 AS INTEGER) AS depth, t.layer_sizes[2] AS width, rr.reached,
    rr.reached_epoch, c.elapsed_seconds AS seconds_to_target, rr.final_dev_accuracy
FROM run_results rr JOIN train_runs t USING (run_id)
LEFT JOIN clean c ON c.run_id = rr.run_id AND c.epoch = rr.reached_epoch
WHERE t.experiment = 'arch_grid'
"""

MODE_COMPARISON_SQL = f"""
WITH {RUN_RESULTS_ROWS},
m AS (
    SELECT CASE WHEN lower(trim(t.mode)) IN ('minibatch', 'mini_batch') THEN 'mini-batch' ELSE lower(trim(t.mode)) END
        AS mode, rr.*
    FROM run_results rr JOIN train_runs t USING (run_id) WHERE t.experiment = 'mode_compare'
)
SELECT mode, CAST(count(*) AS BIGINT) AS runs, avg(total_seconds) AS mean_seconds,
    avg(final_train_accuracy) AS mean_train_accuracy, avg(final_dev_accuracy) AS mean_dev_accuracy,
    avg(final_loss) FILTER (WHERE isfinite(final_loss)) AS mean_final_loss
FROM m GROUP BY mode
"""

LEARNING_RATE_SCHEDULE_SQL = f"""
WITH {CLEAN_LOG},
passes AS (SELECT run_id, learning_rate, decay, unnest(range(max_epochs)) AS epoch FROM train_runs),
f AS (
    SELECT *, coalesce(product(1 + 0.001 * epoch) OVER (
        PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS compound
    FROM passes
),
e AS (
    SELECT run_id, CAST(epoch AS INTEGER) AS epoch, CASE decay
        WHEN 'none' THEN learning_rate
        WHEN 'compound' THEN learning_rate / compound
        WHEN 'step' THEN learning_rate * pow(0.85, greatest(floor((epoch - 1) / 150), 0)) END AS expected_lr
    FROM f
)
SELECT e.run_id, e.epoch, e.expected_lr, c.learning_rate AS logged_lr,
    CASE WHEN c.learning_rate IS NULL THEN NULL
        ELSE coalesce(abs(e.expected_lr - c.learning_rate)
            <= 1e-9 * greatest(abs(e.expected_lr), abs(c.learning_rate)), false) END AS matches
FROM e LEFT JOIN clean c ON c.run_id = e.run_id AND c.epoch = e.epoch
"""

VALIDATE_RUN_SPEC_SQL = """
SELECT run_id, reason IS NULL AS valid, reason FROM (
    SELECT run_id, CASE
        WHEN len(layer_sizes) < 2 OR len(list_filter(layer_sizes, lambda s: s IS NULL OR s < 1)) > 0 THEN 'layers'
        WHEN len(activations) <> len(layer_sizes) - 1 THEN 'activation_count'
        WHEN len(list_filter(activations,
            lambda a: a IS NULL OR a NOT IN ('relu', 'tanh', 'sigmoid', 'linear', 'softmax'))) > 0 THEN 'activation_name'
        WHEN list_contains(activations[1:len(activations) - 1], 'softmax') THEN 'softmax_hidden'
        WHEN mode IS NULL OR mode NOT IN ('batch', 'mini-batch', 'stochastic') THEN 'mode'
        WHEN mode IN ('mini-batch', 'stochastic') AND (batch_size IS NULL OR batch_size <= 0) THEN 'batch_size'
        WHEN learning_rate IS NULL OR NOT isfinite(learning_rate) OR learning_rate <= 0 THEN 'learning_rate'
    END AS reason
    FROM train_runs
)
"""

# Walks each run up its parent links for twice the run count, so a walk that never
# ends has gone round its cycle; the cycle's smallest id is then its root.
RESUME_CHAINS_SQL = f"""
WITH RECURSIVE {CLEAN_LOG},
par AS (SELECT r.run_id, p.run_id AS parent FROM train_runs r LEFT JOIN train_runs p ON r.resumed_from = p.run_id),
n AS (SELECT count(*) AS n FROM train_runs),
walk(start, node, steps) AS (
    SELECT run_id, run_id, 0 FROM train_runs
    UNION ALL
    SELECT w.start, p.parent, w.steps + 1 FROM walk w JOIN par p ON p.run_id = w.node
    WHERE p.parent IS NOT NULL AND w.steps < 2 * (SELECT n FROM n)
),
ends AS (SELECT start, max(steps) AS last_step FROM walk GROUP BY start),
roots AS (
    SELECT e.start AS run_id, CASE WHEN e.last_step >= 2 * (SELECT n FROM n)
        THEN (SELECT min(w.node) FROM walk w WHERE w.start = e.start AND w.steps >= (SELECT n FROM n))
        ELSE (SELECT w.node FROM walk w WHERE w.start = e.start AND w.steps = e.last_step) END AS root_run_id
    FROM ends e
),
logged AS (SELECT run_id, count(*) AS n FROM clean GROUP BY run_id)
SELECT r.root_run_id, CAST(count(*) AS BIGINT) AS runs,
    arg_max(t.run_id, (t.submitted_at, t.run_id)) AS last_run_id,
    CAST(coalesce(sum(l.n), 0) AS BIGINT) AS epochs_logged
FROM roots r JOIN train_runs t USING (run_id) LEFT JOIN logged l USING (run_id)
GROUP BY r.root_run_id
"""

CHECKPOINT_COMPLETENESS_SQL = """
WITH pos AS (
    SELECT run_id, epoch, layer, kind, i, j, count(*) AS n, count(DISTINCT value) AS nv
    FROM model_weights GROUP BY run_id, epoch, layer, kind, i, j
),
shaped AS (
    SELECT p.*, t.layer_sizes, t.run_id IS NOT NULL AS known,
        coalesce(p.layer >= 1 AND p.layer < len(t.layer_sizes) AND p.i >= 0 AND p.i < t.layer_sizes[p.layer + 1]
            AND ((p.kind = 'W' AND p.j >= 0 AND p.j < t.layer_sizes[p.layer]) OR (p.kind = 'b' AND p.j = 0)),
            false) AS inside
    FROM pos p LEFT JOIN train_runs t USING (run_id)
),
per AS (
    SELECT run_id, epoch, bool_or(known) AS known, any_value(layer_sizes) AS sizes, count(*) AS distinct_params,
        count(*) FILTER (WHERE inside) AS inside, count(*) FILTER (WHERE NOT inside) AS extra,
        sum(n - 1) AS repeated, count(*) FILTER (WHERE nv > 1) AS conflicting
    FROM shaped GROUP BY run_id, epoch
),
expect AS (
    SELECT *, CASE WHEN known THEN
        list_sum(list_transform(range(1, len(sizes)), lambda l: CAST(sizes[l + 1] AS BIGINT) * (sizes[l] + 1)))
        END AS expected
    FROM per
)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, CAST(expected AS BIGINT) AS expected,
    CAST(distinct_params AS BIGINT) AS distinct_params, CAST(expected - inside AS BIGINT) AS missing,
    CAST(extra AS BIGINT) AS extra, CAST(repeated AS BIGINT) AS repeated, CAST(conflicting AS BIGINT) AS conflicting,
    coalesce(known AND expected - inside = 0 AND extra = 0 AND conflicting = 0, false) AS complete
FROM expect
"""

MISSING_CELLS_BY_COLUMN_SQL = f"""
WITH {CELLS},
per_pos AS (SELECT pos, count(*) FILTER (WHERE {audit_missing('c')}) AS m FROM cells GROUP BY pos),
cols AS (
    SELECT 'label' AS column_name,
        (SELECT count(*) FILTER (WHERE {audit_missing('label_text')}) FROM digit_rows WHERE len(cells) = 784) AS missing
    UNION ALL
    SELECT 'p' || r.range, coalesce(p.m, 0) FROM range(784) r LEFT JOIN per_pos p ON p.pos = r.range
)
SELECT column_name, CAST(missing AS BIGINT) AS missing FROM cols
UNION ALL SELECT 'total', CAST(sum(missing) AS BIGINT) FROM cols
"""

NON_NUMERIC_COLUMNS_SQL = f"""
WITH {CELLS}
SELECT CAST(pos AS INTEGER) AS pos, CAST(count(*) AS BIGINT) AS bad_cells FROM cells
WHERE NOT {audit_missing('c')} AND {parsed('c')} IS NULL
GROUP BY pos
"""

PIXEL_RANGE_SQL = f"""
WITH {CELLS}, v AS (SELECT {parsed('c')} AS v FROM cells)
SELECT min(v) AS min_value, max(v) AS max_value, coalesce(min(v) >= 0 AND max(v) <= 255, true) AS in_range FROM v
"""

CELL_STATISTICS_SQL = f"""
WITH {CELLS}, v AS (SELECT {parsed('c')} AS v FROM cells)
SELECT CAST(count(v) AS BIGINT) AS cells, avg(v) AS mean, sum(v) AS total, stddev_samp(v) AS std,
    min(v) AS min_value, max(v) AS max_value
FROM v
"""

# Groups of rows with one parsed pixel list (missing equal to missing).
PIXEL_GROUPS = PARSED_ROWS + """,
groups AS (
    SELECT f, min(row_id) AS group_row_id, count(*) AS rows, list_sort(list_distinct(list(label))) AS labels
    FROM parsed GROUP BY f
)"""

LABEL_CONFLICT_ROWS_SQL = f"""
WITH {PIXEL_GROUPS}
SELECT p.row_id, g.group_row_id, g.labels FROM parsed p JOIN groups g ON p.f IS NOT DISTINCT FROM g.f
WHERE len(g.labels) > 1
"""

CONFLICTING_FINGERPRINTS_SQL = f"""
WITH {PIXEL_GROUPS}
SELECT group_row_id, CAST(rows AS BIGINT) AS rows, labels FROM groups WHERE len(labels) > 1
"""

FEATURE_DUPLICATES_SQL = f"""
WITH {PIXEL_GROUPS}
SELECT p.row_id, g.group_row_id AS first_row_id FROM parsed p JOIN groups g ON p.f IS NOT DISTINCT FROM g.f
WHERE len(g.labels) <= 1 AND p.row_id > g.group_row_id
"""

DEDUPE_ROWS_SQL = """
SELECT min(row_id) AS row_id, CAST(count(*) AS BIGINT) AS copies FROM digit_rows GROUP BY label_text, cells
"""

CLASS_EXEMPLARS_SQL = f"""
WITH {FLAGGED_ROWS},
kept AS (
    SELECT row_id, CAST(label AS INTEGER) AS label, f FROM flagged
    WHERE NOT (missing OR out_of_range OR bad_label OR conflict OR duplicate)
)
SELECT DISTINCT ON (label) label, row_id, list_transform(range(28), lambda r: f[r * 28 + 1:r * 28 + 28]) AS image
FROM kept ORDER BY label, row_id
"""

PIXEL_ARRAY_STATS_SQL = f"""
WITH {FLAGGED_ROWS},
kept AS (SELECT f FROM flagged WHERE NOT (missing OR out_of_range OR bad_label OR conflict OR duplicate)),
v AS (SELECT unnest(f) AS v FROM kept)
SELECT CAST(count(v) AS BIGINT) AS cells, sum(v) AS total, avg(v) AS mean, stddev_samp(v) AS stddev,
    min(v) AS min_value, max(v) AS max_value
FROM v
"""

FILE_INGEST_REPORT_SQL = """
WITH per_file AS (
    SELECT file_id, count(*) AS lines_read, count(*) FILTER (WHERE len(cells) <> 784) AS malformed_lines,
        min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM digit_rows GROUP BY file_id
)
SELECT s.file_id, s.path, s.declared_rows, CAST(coalesce(p.lines_read, 0) AS BIGINT) AS lines_read,
    CAST(coalesce(p.malformed_lines, 0) AS BIGINT) AS malformed_lines,
    coalesce(s.declared_rows <> coalesce(p.lines_read, 0), false) AS count_mismatch,
    EXISTS (SELECT 1 FROM source_files o WHERE o.path = s.path AND (o.uploaded_at < s.uploaded_at
        OR (o.uploaded_at = s.uploaded_at AND o.file_id < s.file_id))) AS reupload,
    timezone('UTC', p.first_ingested_at) AS first_ingested_at, timezone('UTC', p.last_ingested_at) AS last_ingested_at
FROM source_files s LEFT JOIN per_file p USING (file_id)
"""

IMPUTE_MODE_TEXT_SQL = """
WITH fills AS (
    SELECT
        coalesce((SELECT cohort FROM writers WHERE cohort IS NOT NULL AND cohort <> ''
            GROUP BY cohort ORDER BY count(*) DESC, cohort COLLATE "binary" LIMIT 1), 'Unknown') AS cohort,
        coalesce((SELECT handedness FROM writers WHERE handedness IS NOT NULL AND handedness <> ''
            GROUP BY handedness ORDER BY count(*) DESC, handedness COLLATE "binary" LIMIT 1), 'Unknown') AS handedness
)
SELECT w.writer_id,
    CASE WHEN w.cohort IS NULL OR w.cohort = '' THEN f.cohort ELSE w.cohort END AS cohort,
    CASE WHEN w.handedness IS NULL OR w.handedness = '' THEN f.handedness ELSE w.handedness END AS handedness
FROM writers w, fills f
"""

IQR_FENCES_SQL = f"""
WITH {CELLS}, v AS (SELECT pos, {parsed('c')} AS v FROM cells),
q AS (
    SELECT pos, count(v) AS present, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
    FROM v WHERE v IS NOT NULL GROUP BY pos
)
SELECT CAST(pos AS INTEGER) AS pos, CAST(present AS BIGINT) AS present, q1, q3,
    q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM q
"""

CAPPED_POSITIONS_SQL = f"""
WITH {CELLS}, v AS (SELECT pos, {parsed('c')} AS v FROM cells),
q AS (
    SELECT pos, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM v WHERE v IS NOT NULL GROUP BY pos
),
fences AS (SELECT pos, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q WHERE q3 - q1 > 0),
counts AS (
    SELECT f.pos, count(*) FILTER (WHERE v.v < f.lower) AS below, count(*) FILTER (WHERE v.v > f.upper) AS above
    FROM v JOIN fences f USING (pos) GROUP BY f.pos
)
SELECT CAST(pos AS INTEGER) AS pos, CAST(below AS BIGINT) AS below, CAST(above AS BIGINT) AS above FROM counts
WHERE below + above > 0
"""

PARSE_DIGIT_ROWS_SQL = f"""
WITH {PARSED_ROWS}
SELECT p.row_id, d.file_id, d.line_no, d.writer_id, p.label, p.f AS features
FROM parsed p JOIN digit_rows d USING (row_id)
"""

RESHAPE_IMAGES_SQL = f"""
WITH {PARSED_ROWS}
SELECT row_id, list_transform(range(28), lambda r: f[r * 28 + 1:r * 28 + 28]) AS image FROM parsed
"""

CLIP_PIXELS_SQL = f"""
WITH {PARSED_ROWS}
SELECT row_id, list_transform(f, lambda x: CASE WHEN x < 0 THEN 0.0 WHEN x > 255 THEN 255.0 ELSE x END) AS features
FROM parsed
"""

ROUND_PIXELS_SQL = f"""
WITH {PARSED_ROWS}
SELECT row_id, CAST(round_even(label, 0) AS BIGINT) AS label,
    list_transform(f, lambda x: CAST(round_even(x, 0) AS BIGINT)) AS features
FROM parsed
WHERE isfinite(label) AND len(list_filter(f, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""

# Per-position mean of present pixels, as a 784-long list.
PIXEL_MEANS = PARSED_ROWS + """,
means AS (
    SELECT list(m ORDER BY pos) AS ml FROM (
        SELECT pos, avg(v) AS m FROM (SELECT unnest(range(784)) AS pos, unnest(f) AS v FROM parsed) GROUP BY pos
    )
)"""

IMPUTE_PIXEL_MEANS_SQL = f"""
WITH {PIXEL_MEANS}
SELECT row_id, list_transform(range(784), lambda i: coalesce(f[i + 1], ml[i + 1])) AS features FROM parsed, means
"""


def fenced(values: str, quartiles: str) -> str:
    """Each value clamped to its position's 1.5-IQR fences where the spread is positive; missing stays missing."""
    return (
        f"list_transform(range(784), lambda i: CASE WHEN {values}[i + 1] IS NULL THEN NULL "
        f"WHEN {quartiles}.q3s[i + 1] - {quartiles}.q1s[i + 1] > 0 "
        f"THEN least(greatest({values}[i + 1], {quartiles}.q1s[i + 1] - 1.5 * ({quartiles}.q3s[i + 1] - {quartiles}.q1s[i + 1])), "
        f"{quartiles}.q3s[i + 1] + 1.5 * ({quartiles}.q3s[i + 1] - {quartiles}.q1s[i + 1])) ELSE {values}[i + 1] END)"
    )


def quartile_lists(table: str) -> str:
    """One row holding per-position q1 and q3 lists of a (row, f) table's present values."""
    return f"""(
    SELECT list(q1 ORDER BY pos) AS q1s, list(q3 ORDER BY pos) AS q3s FROM (
        SELECT pos, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
        FROM (SELECT unnest(range(784)) AS pos, unnest(f) AS v FROM {table}) WHERE v IS NOT NULL GROUP BY pos
    ) RIGHT JOIN range(784) r ON pos = r.range
)"""


CAP_OUTLIERS_SQL = f"""
WITH {PARSED_ROWS},
ql AS {quartile_lists('parsed')}
SELECT row_id, {fenced('f', 'ql')} AS features FROM parsed, ql
"""

REPAIR_DIGITS_SQL = f"""
WITH rows AS (SELECT * FROM digit_rows WHERE len(cells) = 784),
firsts AS (SELECT min(row_id) AS row_id FROM rows GROUP BY label_text, cells),
parsed AS (
    SELECT r.row_id, {parsed('r.label_text')} AS label, list_transform(r.cells, lambda c: {parsed('c')}) AS f
    FROM rows r SEMI JOIN firsts USING (row_id)
),
labelled AS (SELECT * FROM parsed WHERE label BETWEEN 0 AND 9),
means AS (
    SELECT list(m ORDER BY pos) AS ml FROM (
        SELECT pos, avg(v) AS m FROM (SELECT unnest(range(784)) AS pos, unnest(f) AS v FROM labelled) GROUP BY pos
    )
),
filled AS (
    SELECT row_id, label, list_transform(range(784), lambda i: coalesce(f[i + 1], ml[i + 1])) AS f
    FROM labelled, means
),
ql AS {quartile_lists('filled')},
capped AS (SELECT row_id, label, {fenced('f', 'ql')} AS f FROM filled, ql)
SELECT row_id, CAST(round_even(label, 0) AS BIGINT) AS label,
    list_transform(f, lambda x: CAST(round_even(least(greatest(x, 0.0), 255.0), 0) AS BIGINT)) AS features
FROM capped
"""

REPAIR_MIXED_TABLE_SQL = f"""
WITH digit_lines AS (
    SELECT r.row_id, r.label_text, r.cells, w.cohort, w.handedness
    FROM digit_rows r LEFT JOIN writers w USING (writer_id) WHERE len(r.cells) = 784
),
repaired AS (
    {REPAIR_DIGITS_SQL.replace("FROM digit_rows", "FROM digit_lines").replace("GROUP BY label_text, cells", "GROUP BY label_text, cells, cohort, handedness")}
),
texts AS (SELECT d.row_id, nullif(d.cohort, '') AS cohort, nullif(d.handedness, '') AS handedness FROM digit_lines d SEMI JOIN repaired USING (row_id)),
fills AS (
    SELECT
        (SELECT cohort FROM texts WHERE cohort IS NOT NULL GROUP BY cohort ORDER BY count(*) DESC, cohort LIMIT 1) AS c,
        (SELECT handedness FROM texts WHERE handedness IS NOT NULL GROUP BY handedness ORDER BY count(*) DESC, handedness LIMIT 1) AS h
)
SELECT r.*, coalesce(t.cohort, c, 'Unknown') AS cohort, coalesce(t.handedness, h, 'Unknown') AS handedness
FROM repaired r JOIN texts t USING (row_id), fills
"""

AUDIT_DIGITS_SQL = f"""
WITH rows AS (SELECT label_text, cells FROM digit_rows WHERE len(cells) = 784),
{CELLS},
m AS (
    SELECT
        (SELECT count(*) FROM rows) AS rows,
        (SELECT count(*) FILTER (WHERE {audit_missing('label_text')}) FROM rows)
            + (SELECT count(*) FILTER (WHERE {audit_missing('c')}) FROM cells) AS missing_cells,
        (SELECT count(*) FROM rows) - (SELECT count(*) FROM (SELECT DISTINCT label_text, cells FROM rows))
            AS duplicate_rows,
        (SELECT count(*) FILTER (WHERE NOT coalesce({parsed('label_text')} IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9), false))
            FROM rows) AS invalid_labels,
        (SELECT count(DISTINCT pos) FROM cells WHERE NOT {audit_missing('c')} AND {parsed('c')} IS NULL)
            AS non_numeric_columns,
        (SELECT min({parsed('c')}) FROM cells) AS min_value,
        (SELECT max({parsed('c')}) FROM cells) AS max_value
),
v AS (SELECT *, coalesce(min_value >= 0 AND max_value <= 255, true) AS in_range FROM m),
i AS (
    SELECT *, list_filter([
        CASE WHEN missing_cells > 0 THEN 'missing_values' END,
        CASE WHEN duplicate_rows > 0 THEN 'duplicate_rows' END,
        CASE WHEN invalid_labels > 0 THEN 'invalid_labels' END,
        CASE WHEN non_numeric_columns > 0 THEN 'non_numeric_columns' END,
        CASE WHEN NOT in_range THEN 'out_of_range' END], lambda x: x IS NOT NULL) AS issues
    FROM v
)
SELECT CAST(rows AS BIGINT) AS rows, CAST(missing_cells AS BIGINT) AS missing_cells,
    CAST(duplicate_rows AS BIGINT) AS duplicate_rows, CAST(invalid_labels AS BIGINT) AS invalid_labels,
    CAST(non_numeric_columns AS BIGINT) AS non_numeric_columns, min_value, max_value, in_range, issues,
    CASE WHEN len(issues) = 0 THEN 'clean' ELSE 'dirty' END AS verdict
FROM i
"""

PROFILE_COLUMNS_SQL = f"""
WITH rows AS (SELECT label_text, cells FROM digit_rows WHERE len(cells) = 784),
c AS (
    SELECT 'label' AS column_name, label_text AS c FROM rows
    UNION ALL SELECT 'p' || pos, c FROM (SELECT unnest(range(784)) AS pos, unnest(cells) AS c FROM rows)
),
k AS (
    SELECT column_name, count(*) FILTER (WHERE NOT miss) AS non_missing,
        bool_and(regexp_full_match({_trim('c')}, '[+-]?[0-9]+')) FILTER (WHERE NOT miss) AS all_int,
        bool_and({parsed('c')} IS NOT NULL) FILTER (WHERE NOT miss) AS all_num
    FROM (SELECT column_name, c, {audit_missing('c')} AS miss FROM c) GROUP BY column_name
)
SELECT column_name, CASE WHEN non_missing = 0 THEN 'double' WHEN all_int THEN 'integer' WHEN all_num THEN 'double'
        ELSE 'text' END AS kind,
    CAST(non_missing AS BIGINT) AS non_missing, CAST((SELECT count(*) FROM rows) AS BIGINT) AS rows
FROM k
"""

PAGE_ROWS_SQL = """
SELECT position, row_id, label_text, cells FROM (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, row_id, label_text, cells FROM digit_rows
) WHERE position < 5
"""

KEPT_ROWS = FLAGGED_ROWS + """,
kept AS (
    SELECT row_id, CAST(label AS INTEGER) AS label, f FROM flagged
    WHERE NOT (missing OR out_of_range OR bad_label OR conflict OR duplicate)
)"""

SCALE_FEATURES_SQL = f"""
WITH {KEPT_ROWS}
SELECT row_id, label, list_transform(f, lambda v: v / 255.0) AS x FROM kept
"""

ONE_HOT_LABELS_SQL = f"""
WITH {KEPT_ROWS}
SELECT row_id, label, list_transform(range(10), lambda k: CASE WHEN k = label THEN 1.0 ELSE 0.0 END) AS y FROM kept
"""

# With no seed the cleaned rows keep file order: the first 1,000 by row_id are dev.
SPLIT_ROWS = KEPT_ROWS + """,
split_rows AS (
    SELECT *, row_number() OVER (ORDER BY row_id) AS k,
        CASE WHEN row_number() OVER (ORDER BY row_id) <= 1000 THEN 'dev' ELSE 'train' END AS split
    FROM kept
)"""

HOLDOUT_SPLIT_SQL = f"""
WITH {SPLIT_ROWS}
SELECT row_id, split FROM split_rows
"""

ASSIGN_BATCHES_SQL = f"""
WITH {SPLIT_ROWS}
SELECT row_id, CAST((k - 1000 - 1) // 64 AS BIGINT) AS batch FROM split_rows WHERE split = 'train'
"""

DATASET_SHAPE_SQL = f"""
WITH {SPLIT_ROWS}
SELECT split, CAST(count(*) AS BIGINT) AS rows, CAST(max(len(f)) AS INTEGER) AS width,
    CAST(count(DISTINCT label) AS BIGINT) AS classes
FROM split_rows GROUP BY split
"""

def activated(z: str, act: str) -> str:
    """A layer's activation applied to the list `z`, by the activation's name."""
    return (
        f"CASE {act} WHEN 'relu' THEN list_transform({z}, lambda v: greatest(v, 0.0)) "
        f"WHEN 'tanh' THEN list_transform({z}, lambda v: tanh(v)) "
        f"WHEN 'sigmoid' THEN list_transform({z}, lambda v: 1.0 / (1.0 + exp(-least(greatest(v, -250.0), 250.0)))) "
        f"WHEN 'linear' THEN {z} "
        f"WHEN 'softmax' THEN list_transform({z}, lambda v: exp(v - list_max({z})) "
        f"/ list_sum(list_transform({z}, lambda u: exp(u - list_max({z}))))) END"
    )


# Complete checkpoints of runs that pass the spec checks.
USABLE_CHECKPOINTS = f"""
complete AS ({CHECKPOINT_COMPLETENESS_SQL}),
valid AS ({VALIDATE_RUN_SPEC_SQL}),
usable AS (
    SELECT c.run_id, c.epoch FROM complete c JOIN valid v USING (run_id) WHERE c.complete AND v.valid
)"""


def forward(rows: str, checkpoints: str, every_layer: bool = False) -> str:
    """CTEs ending in `fwd(run_id, epoch, row_id, label, split, layer, z, probs)`: the rows
    of the `rows` CTE (row_id, label, f, split) scored under each checkpoint of
    `checkpoints`; the last layer only, or with `every_layer` each layer 1..L, where
    `probs` is then that layer's activation.

    Each recursion step applies the previous layer's activation and the next weights.
    """
    kept_layers = "layer >= 1" if every_layer else "layer = last_layer"
    return f"""
w AS (SELECT DISTINCT m.* FROM model_weights m JOIN {checkpoints} USING (run_id, epoch)),
w_rows AS (
    SELECT run_id, epoch, layer, i, list(value ORDER BY j) AS wr FROM w WHERE kind = 'W'
    GROUP BY run_id, epoch, layer, i
),
layers AS (
    SELECT l.run_id, l.epoch, l.layer, l.wm, b.bv, t.activations[l.layer] AS act,
        max(l.layer) OVER (PARTITION BY l.run_id, l.epoch) AS last_layer
    FROM (SELECT run_id, epoch, layer, list(wr ORDER BY i) AS wm FROM w_rows GROUP BY run_id, epoch, layer) l
    JOIN (SELECT run_id, epoch, layer, list(value ORDER BY i) AS bv FROM w WHERE kind = 'b'
        GROUP BY run_id, epoch, layer) b USING (run_id, epoch, layer)
    JOIN train_runs t ON t.run_id = l.run_id
),
fwd AS (
    WITH RECURSIVE step(run_id, epoch, row_id, label, split, layer, z, act, last_layer) AS (
        SELECT c.run_id, c.epoch, r.row_id, r.label, r.split, 0, list_transform(r.f, lambda v: v / 255.0), 'linear',
            (SELECT max(l.last_layer) FROM layers l WHERE l.run_id = c.run_id AND l.epoch = c.epoch)
        FROM {rows} r, {checkpoints} c
        UNION ALL
        SELECT s.run_id, s.epoch, s.row_id, s.label, s.split, l.layer,
            list_transform(range(len(l.wm)), lambda i: list_dot_product(l.wm[i + 1], {activated('s.z', 's.act')})
                + l.bv[i + 1]),
            l.act, s.last_layer
        FROM step s JOIN layers l ON l.run_id = s.run_id AND l.epoch = s.epoch AND l.layer = s.layer + 1
    )
    SELECT run_id, epoch, row_id, label, split, layer, z, {activated('z', 'act')} AS probs FROM step
    WHERE {kept_layers}
)"""


SCORED_ROWS = KEPT_ROWS + f""",
{USABLE_CHECKPOINTS},
ck AS (SELECT run_id, epoch FROM usable ORDER BY run_id, epoch LIMIT 1),
scored_input AS (SELECT row_id, label, f, NULL AS split FROM kept),
{forward('scored_input', 'ck')}"""

SCORE_PROBABILITIES_SQL = f"""
WITH {SCORED_ROWS}
SELECT row_id, probs FROM fwd
"""

PREDICT_DIGITS_SQL = f"""
WITH {SCORED_ROWS},
pred AS (SELECT row_id, label, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS prediction FROM fwd)
SELECT row_id, label, prediction, prediction = label AS correct FROM pred
"""

CHECKPOINT_ACCURACY_SQL = f"""
WITH {SPLIT_ROWS},
{USABLE_CHECKPOINTS},
{forward('split_rows', 'usable')},
pred AS (SELECT run_id, epoch, split, label, list_position(probs, list_max(probs)) - 1 AS prediction FROM fwd)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, split, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
    count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM pred GROUP BY run_id, epoch, split
"""

CHECKPOINT_LOSS_SQL = f"""
WITH {SPLIT_ROWS},
{USABLE_CHECKPOINTS},
ck AS (SELECT run_id, epoch FROM usable ORDER BY run_id, epoch LIMIT 1),
train_rows AS (SELECT * FROM split_rows WHERE split = 'train'),
{forward('train_rows', 'ck')},
data AS (SELECT run_id, epoch, count(*) AS m, avg(-ln(probs[label + 1] + 1e-8)) AS data_loss FROM fwd
    GROUP BY run_id, epoch),
sq AS (SELECT sum(value * value) AS sq FROM w WHERE kind = 'W')
SELECT d.run_id, CAST(d.epoch AS INTEGER) AS epoch, CAST(d.m AS BIGINT) AS m, d.data_loss,
    t.l2 / (2 * d.m) * (SELECT sq FROM sq) AS penalty,
    d.data_loss + t.l2 / (2 * d.m) * (SELECT sq FROM sq) AS loss
FROM data d JOIN train_runs t USING (run_id)
"""

CONFUSION_MATRIX_SQL = f"""
WITH {SPLIT_ROWS},
{USABLE_CHECKPOINTS},
ck AS (SELECT run_id, epoch FROM usable ORDER BY run_id, epoch LIMIT 1),
{forward('split_rows', 'ck')},
pred AS (SELECT run_id, epoch, split, label, list_position(probs, list_max(probs)) - 1 AS prediction FROM fwd)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, split, label, CAST(prediction AS INTEGER) AS prediction,
    CAST(count(*) AS BIGINT) AS rows
FROM pred GROUP BY run_id, epoch, split, label, prediction
"""

LAYER_OUTPUTS_SQL = f"""
WITH {KEPT_ROWS},
{USABLE_CHECKPOINTS},
ck AS (SELECT run_id, epoch FROM usable ORDER BY run_id, epoch LIMIT 1),
scored_input AS (SELECT row_id, label, f, NULL AS split FROM kept),
{forward('scored_input', 'ck', every_layer=True)}
SELECT row_id, CAST(layer AS INTEGER) AS layer, z, probs AS a FROM fwd
"""

NEAREST_IMAGE_BASELINE_SQL = f"""
WITH {KEPT_ROWS},
placed AS (SELECT row_id, label, f, list_inner_product(f, f) AS sq, row_number() OVER (ORDER BY row_id) AS position FROM kept),
pairs AS (
    SELECT d.row_id, t.row_id AS other, t.label AS prediction, d.sq + t.sq - 2 * list_inner_product(d.f, t.f) AS distance
    FROM placed d, placed t WHERE d.position <= 1000 AND t.position > 1000
),
best AS (SELECT row_id, min((distance, other, prediction)) AS b FROM pairs GROUP BY row_id)
SELECT d.row_id, d.label, b[2] AS nearest_row_id, b[1] AS distance, b[3] AS prediction, b[3] = d.label AS correct
FROM placed d LEFT JOIN best USING (row_id) WHERE d.position <= 1000
"""

REVIEW_PREDICTIONS_SQL = f"""
WITH {KEPT_ROWS},
{USABLE_CHECKPOINTS},
ck AS (SELECT run_id, epoch FROM usable ORDER BY run_id, epoch LIMIT 1),
page AS (
    SELECT * FROM (SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, row_id, label, f FROM kept)
    WHERE position < 100
),
scored_input AS (SELECT row_id, label, f, NULL AS split FROM page),
{forward('scored_input', 'ck')},
pred AS (SELECT row_id, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS prediction FROM fwd)
SELECT p.position, p.row_id, list_transform(range(28), lambda r: p.f[r * 28 + 1:r * 28 + 28]) AS image,
    p.label, d.prediction, d.prediction = p.label AS correct
FROM page p JOIN pred d USING (row_id)
"""

INGEST_LAG_SQL = """
SELECT f.file_id, CAST(count(d.row_id) AS BIGINT) AS lines, min(lag) AS min_lag_seconds,
    median(lag) AS median_lag_seconds, max(lag) AS max_lag_seconds
FROM source_files f LEFT JOIN (
    SELECT d.file_id, d.row_id, (epoch_us(d.ingested_at) - epoch_us(s.uploaded_at)) / 1e6 AS lag
    FROM digit_rows d JOIN source_files s USING (file_id)
) d USING (file_id)
GROUP BY f.file_id
"""

ALL_CHECKPOINTS = f"""
all_weights AS (SELECT * FROM model_weights UNION ALL BY NAME SELECT * FROM resume_weights),
complete AS ({CHECKPOINT_COMPLETENESS_SQL.replace("FROM model_weights", "FROM all_weights")}),
valid AS ({VALIDATE_RUN_SPEC_SQL})"""

RESTART_PLAN_SQL = f"""
WITH {RUN_RESULTS_ROWS},
{ALL_CHECKPOINTS},
saved AS (SELECT run_id, epoch FROM complete WHERE complete),
stopped AS (
    SELECT r.run_id, (SELECT max(epoch) FROM clean c WHERE c.run_id = r.run_id) AS last_epoch,
        (SELECT max(epoch) FROM saved s WHERE s.run_id = r.run_id) AS checkpoint_epoch
    FROM train_runs r JOIN valid v USING (run_id)
    WHERE v.valid AND (r.run_id, r.max_epochs - 1) NOT IN (SELECT (run_id, epoch) FROM clean)
        AND (r.run_id, r.max_epochs - 1) NOT IN (SELECT (run_id, epoch) FROM saved)
        AND r.run_id NOT IN (SELECT run_id FROM run_results WHERE reached)
)
SELECT run_id, last_epoch, checkpoint_epoch, coalesce(checkpoint_epoch + 1, 0) AS next_epoch,
    greatest(coalesce(last_epoch - coalesce(checkpoint_epoch, -1), 0), 0) AS repeated_passes,
    EXISTS (SELECT 1 FROM train_runs o WHERE o.resumed_from = s.run_id AND o.run_id <> s.run_id) AS continued
FROM stopped s
"""

# Query name -> reference SQL, for the tests and for callers who check a job.
ORACLES = {
    "rejected_with_reasons": REJECTED_WITH_REASONS_SQL,
    "reject_digits": REJECT_DIGITS_SQL,
    "rejection_by_class": REJECTION_BY_CLASS_SQL,
    "rejection_by_writer": REJECTION_BY_WRITER_SQL,
    "row_flags": ROW_FLAGS_SQL,
    "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES_SQL,
    "duplicate_row_count": DUPLICATE_ROW_COUNT_SQL,
    "invalid_label_counts": INVALID_LABEL_COUNTS_SQL,
    "weight_norms": WEIGHT_NORMS_SQL,
    "cleaning_summary": CLEANING_SUMMARY_SQL,
    "checkpoint_completeness": CHECKPOINT_COMPLETENESS_SQL,
    "missing_cells_by_column": MISSING_CELLS_BY_COLUMN_SQL,
    "non_numeric_columns": NON_NUMERIC_COLUMNS_SQL,
    "pixel_range": PIXEL_RANGE_SQL,
    "cell_statistics": CELL_STATISTICS_SQL,
    "label_conflict_rows": LABEL_CONFLICT_ROWS_SQL,
    "conflicting_fingerprints": CONFLICTING_FINGERPRINTS_SQL,
    "feature_duplicates": FEATURE_DUPLICATES_SQL,
    "dedupe_rows": DEDUPE_ROWS_SQL,
    "class_exemplars": CLASS_EXEMPLARS_SQL,
    "pixel_array_stats": PIXEL_ARRAY_STATS_SQL,
    "file_ingest_report": FILE_INGEST_REPORT_SQL,
    "impute_mode_text": IMPUTE_MODE_TEXT_SQL,
    "iqr_fences": IQR_FENCES_SQL,
    "capped_positions": CAPPED_POSITIONS_SQL,
    "parse_digit_rows": PARSE_DIGIT_ROWS_SQL,
    "reshape_images": RESHAPE_IMAGES_SQL,
    "clip_pixels": CLIP_PIXELS_SQL,
    "round_pixels": ROUND_PIXELS_SQL,
    "impute_pixel_means": IMPUTE_PIXEL_MEANS_SQL,
    "cap_outliers": CAP_OUTLIERS_SQL,
    "repair_digits": REPAIR_DIGITS_SQL,
    "repair_mixed_table": REPAIR_MIXED_TABLE_SQL,
    "audit_digits": AUDIT_DIGITS_SQL,
    "profile_columns": PROFILE_COLUMNS_SQL,
    "page_rows": PAGE_ROWS_SQL,
    "scale_features": SCALE_FEATURES_SQL,
    "one_hot_labels": ONE_HOT_LABELS_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "assign_batches": ASSIGN_BATCHES_SQL,
    "dataset_shape": DATASET_SHAPE_SQL,
    "score_probabilities": SCORE_PROBABILITIES_SQL,
    "predict_digits": PREDICT_DIGITS_SQL,
    "checkpoint_accuracy": CHECKPOINT_ACCURACY_SQL,
    "checkpoint_loss": CHECKPOINT_LOSS_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "layer_outputs": LAYER_OUTPUTS_SQL,
    "nearest_image_baseline": NEAREST_IMAGE_BASELINE_SQL,
    "review_predictions": REVIEW_PREDICTIONS_SQL,
    "ingest_lag": INGEST_LAG_SQL,
    "restart_plan": RESTART_PLAN_SQL,
}
