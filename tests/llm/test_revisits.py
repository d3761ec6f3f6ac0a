import datetime
import random

from rowsmith.llm.revisits import PERMITTED_HEADERS, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload string, page string"
START = datetime.datetime(2025, 3, 1)


def brute_force(rows):
    found = {}
    for i, page, at, kind, _, sent, _ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[3] == "response" and r[4] == 200 and r[1] == page and page and at and r[2] and r[2] < at]
        if not earlier:
            found[i] = (None, "missing", None, None)
            continue
        best = max(earlier, key=lambda r: (r[2], r[0]))
        a, b = ({k.lower(): v.removeprefix("W/") for k, v in (h or {}).items()} for h in (sent, best[5]))
        key = "etag" if "etag" in a and "etag" in b else "last-modified"
        if a.get(key) is None or a.get(key) != b.get(key):
            found[i] = (best[0], "changed", None, None)
            continue
        update = {k: v for k, v in sent.items() if k.lower() in PERMITTED_HEADERS}
        names = {k.lower() for k in update}
        found[i] = (best[0], "resolved", {k: v for k, v in best[5].items() if k.lower() not in names} | update, best[6])
    return found


def test_equals_search_of_all_records(spark):
    """Made-up captures: many of one page, equal instants, missing headers, times and URLs."""
    draw = random.Random(6)
    rows = []
    for i in range(700):
        headers = {draw.choice(["ETag", "etag"]): draw.choice(["", "W/"]) + f'"{draw.randrange(2)}"'} if draw.random() < 0.7 else {}
        headers |= {"Last-Modified": f"day {draw.randrange(2)}"} if draw.random() < 0.6 else {}
        headers |= {"Date": str(i), "Server": str(i)}
        page = draw.choice([None, "b.org/x", "c.org/?q=1"] + ["a.org/"] * 6)
        at = START + datetime.timedelta(minutes=10 * draw.randrange(300)) if draw.random() < 0.97 else None
        kind = draw.choice(["response", "revisit", "request"])
        rows.append((i, page, at, kind, draw.choice([200, 200, 404]), headers if draw.random() < 0.95 else None, f"body {i}"))
    forms = {"a.org/": ["http://A.org", "https://www.a.org:443/#top", "http://a.org/"], "b.org/x": ["http://b.org/x"], "c.org/?q=1": ["https://c.org?q=1"], None: [None]}
    table = spark.createDataFrame([(r[0], draw.choice(forms[r[1]]), *r[2:], "clash") for r in rows], SCHEMA)
    found = {r["record_id"]: (r["refers_to"], r["outcome"], r["headers"], r["payload"]) for r in resolve_revisits(table).collect()}
    assert found == brute_force(rows)
    assert resolve_revisits(table.limit(0)).count() == 0
