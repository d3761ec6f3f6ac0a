"""Allow and block rules for URLs, looked up in a sorted array of 64-bit digests."""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.tables import prepare


# Every machine gets the whole rule file, so there is a limit to it.
MAX_RULES = 20_000_000


_SENT: set[tuple[str, str]] = set()


def write_rules(spark: SparkSession, rules: dict[str, str]) -> str:
    """Send the rules to every executor as a digest array and the rules' strings; returns their name.

    `rules` maps strings such as "example.org/en/" (host, then path) to "allow" or "block".
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit the file that every machine maps into memory")
    names = sorted(rules, key=lambda r: xxhash.xxh64_intdigest(r))
    name = "url-rules-" + hashlib.sha256(json.dumps([[r, rules[r]] for r in names]).encode()).hexdigest()[:16]
    if (spark.sparkContext.applicationId, name) in _SENT:
        return name
    folder = tempfile.mkdtemp(prefix="rowsmith-")
    texts = [f"{rules[r]} {r}".encode() for r in names]
    np.save(os.path.join(folder, f"{name}-keys.npy"), np.array([xxhash.xxh64_intdigest(r) for r in names], dtype=np.uint64))
    np.save(os.path.join(folder, f"{name}-ends.npy"), np.cumsum([len(t) for t in texts], dtype=np.int64))
    np.save(os.path.join(folder, f"{name}-texts.npy"), np.frombuffer(b"".join(texts), dtype=np.uint8))
    for part in ("keys", "ends", "texts"):
        spark.sparkContext.addFile(os.path.join(folder, f"{name}-{part}.npy"))
    _SENT.add((spark.sparkContext.applicationId, name))
    return name


@lru_cache(maxsize=4)
def _mapped(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, ends, texts = (np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r" if part != "texts" else None) for part in ("keys", "ends", "texts"))
    return keys, ends, texts


def look_up(candidates: list[str], keys: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> list[str | None]:
    """The verdict of each string that is a rule, else None: one binary search for all, then the strings are compared."""
    if not candidates or not len(keys):
        return [None] * len(candidates)
    digests = np.array([xxhash.xxh64_intdigest(c) for c in candidates], dtype=np.uint64)
    found: list[str | None] = [None] * len(candidates)
    at = np.searchsorted(keys, digests)
    for i in np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == digests):
        k = int(at[i])
        while k < len(keys) and keys[k] == digests[i]:  # different strings may share a digest
            verdict, _, rule = texts[ends[k - 1] if k else 0: ends[k]].tobytes().decode().partition(" ")
            if rule == candidates[i]:
                found[i] = verdict
            k += 1
    return found


def judge_urls(urls: DataFrame, rules: dict[str, str], url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each row; columns of these names are replaced.

    A rule fits its host and all subdomains where the path starts with the rule's path. The
    longest rule wins; where none fits, rule is null and the verdict is `otherwise`. The host
    lies between the first "://" and the next "/", "?" or "#", with A-Z in lower case; the
    path ends before "?" or "#". A null URL, or one without "://", has an empty host and path.
    """
    prepare(urls.sparkSession)
    name = write_rules(urls.sparkSession, rules)
    most = max((rule.partition("/")[0].count(".") + 1 for rule in rules), default=0)  # labels of a rule's host
    lengths = sorted({len(r) - r.find("/") for r in rules if "/" in r} | {0 for r in rules if "/" not in r})

    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        candidates, owners = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            labels = host.split(".") if host else []
            for k in range(max(0, len(labels) - most), len(labels)):
                for n in lengths:
                    if n <= len(path):
                        candidates.append(".".join(labels[k:]) + path[:n])
                        owners.append(i)
        best: list[tuple[str | None, str]] = [(None, otherwise)] * len(hosts)
        for i, rule, verdict in zip(owners, candidates, look_up(candidates, *_mapped(name))):
            if verdict and len(rule) > len(best[i][0] or ""):
                best[i] = (rule, verdict)
        return pd.DataFrame(best, columns=["rule", "verdict"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.instr("u", "://") > 0, F.expr("substr(u, instr(u, '://') + 3)")).otherwise("")
    lower = F.translate(F.regexp_extract(F.col("r"), r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = urls.select(F.struct("*").alias("row"), url.alias("u")).select("row", "u", rest.alias("r"))
    rows = rows.select("row", lower.alias("host"), F.regexp_extract("r", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    judged = rows.withColumn("judged", F.pandas_udf(judge, "rule string, verdict string")("host", "path"))
    names = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*(F.col("row")[c].alias(c) for c in names), "host", "path", "judged.rule", "judged.verdict")

