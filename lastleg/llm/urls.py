"""Allow or block URLs using rules stored in a memory-mapped index of sorted digests.

Spark hashes and sorts the rules into one file, which each executor fetches once and its workers
memory-map. Each task generates candidate rules for its URLs and looks up their 64-bit xxhash
digests by binary search. It then compares the stored strings to rule out hash collisions.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lastleg.llm.arrays import find_sorted, to_byte_arrays
from lastleg.llm.tasks import Columns, map_slices, write_shared_file
from lastleg.operators.joins import lookup

MAX_INDEX_BYTES = 2**27

_SPARK_HASH_SEED = 42
_ENTRY_BYTES = 17
# Bit flags: an index entry can be a rule, a bare hostname that has rules, or both.
_HAS_RULES, _ALLOWS, _BLOCKS = 1, 2, 4
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and its `verdict` for each page.

    `rules` has `host`, `path` (empty or starting with `/`) and `verdict` (`allow` or `block`). A
    rule matches URLs on its host or any subdomain when its path is a prefix of the URL's path. The
    longest rule takes precedence, with ties broken by the longer host; a rule listed with both
    verdicts blocks. Rules without a host or a valid verdict are ignored. If no rule matches, `rule`
    is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Each row is evaluated
    independently, regardless of its length and even if its id is null or duplicated. If the index
    would exceed `max_index_bytes`, a shuffle join is used instead, with the same result. Extra
    columns are ignored regardless of their names, and empty input returns no rows.
    """
    entries = _entries(rules)
    index_bytes, longest_host, path_lengths = entries.agg(
        F.sum(F.octet_length("entry") + _ENTRY_BYTES),
        F.max(F.length("entry") - F.col("path_length")),
        F.sort_array(F.collect_set("path_length")),
    ).first()
    addresses = pages.select(
        F.col("page_id").cast("bigint"), *parse_host_and_path(F.col("url"))
    )
    match_rules = _probe_index if (index_bytes or 0) <= max_index_bytes else _join_rules
    matches = match_rules(addresses, entries, longest_host or 0, path_lengths)
    verdict = F.when(F.col("flags") >= _BLOCKS, "block").when(
        F.col("flags") >= _ALLOWS, "allow"
    )
    return matches.select(
        *addresses.columns, "rule", verdict.otherwise(default).alias("verdict")
    )


def parse_host_and_path(url: Column) -> list[Column]:
    """Extract the ASCII-lowercased host after the first `://`, and the path up to `?` or `#`."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _LETTERS.upper(), _LETTERS)


def _entries(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    flag = F.when(F.col("verdict") == "block", _BLOCKS).when(
        F.col("verdict") == "allow", _ALLOWS
    )
    rule_and_host_entries = F.stack(
        F.lit(2),
        F.concat(host, path),
        F.length(path),
        flag,
        host,
        F.lit(0),
        F.lit(_HAS_RULES),
    )
    return (
        rules.where((host != "") & flag.isNotNull())
        .select(rule_and_host_entries.alias("entry", "path_length", "flag"))
        .groupBy("entry")
        .agg(F.max("path_length").alias("path_length"), F.bit_or("flag").alias("flags"))
    )


class DigestIndex:
    """Memory-mapped index file: entry count, sorted digests, string offsets, flags and strings."""

    def __init__(self, path: str):
        content = np.memmap(path, np.uint8, "r")
        num_entries = int(content[:8].view(np.int64)[0])
        _, digests, offsets, self._flags, strings = np.split(
            content, np.cumsum([8, 8 * num_entries, 8 * num_entries + 8, num_entries])
        )
        self._digests = digests.view(np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(strings)]
        self._strings = pa.Array.from_buffers(pa.large_string(), num_entries, buffers)

    @staticmethod
    def encode(entries: pa.Table) -> bytes:
        """Serialize a table of `digest`, `entry` and `flags`, which must be sorted by digest."""
        strings, offsets = to_byte_arrays(entries["entry"].combine_chunks())
        digests = entries["digest"].to_numpy()
        flags = entries["flags"].to_numpy().astype(np.uint8)
        sections = [np.int64(len(entries)), digests, offsets, flags, strings]
        return b"".join(section.tobytes() for section in sections)

    def flags(self, strings: Sequence[str]) -> np.ndarray:
        """Return the flags for each string, or 0 if it is not in the index."""
        digests = [
            xxh64_intdigest(string.encode(), _SPARK_HASH_SEED) for string in strings
        ]
        query_idx, entry_idx = find_sorted(
            self._digests, np.array(digests, np.uint64).view(np.int64)
        )
        stored_strings = self._strings.take(entry_idx).to_numpy(zero_copy_only=False)
        is_match = stored_strings == np.array(strings, object)[query_idx]
        flags = np.zeros(len(strings), np.uint8)
        flags[query_idx[is_match]] = self._flags[entry_idx[is_match]]
        return flags


def _iter_domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the parent domains and the host itself, shortest first, up to `max_length` long."""
    start = len(host)
    while start >= 0:
        start = host.rfind(".", 0, start)
        if len(host) - start - 1 > max_length:
            return
        yield host[start + 1 :]


def _probe_index(
    addresses: DataFrame, entries: DataFrame, longest_host: int, path_lengths: list[int]
) -> DataFrame:
    spark = addresses.sparkSession
    sorted_entries = entries.select(
        F.xxhash64("entry").alias("digest"), "entry", "flags"
    ).sort("digest")
    index_file = write_shared_file(
        spark, DigestIndex.encode(sorted_entries.toArrow()), "digests"
    )
    spark.sparkContext.addFile(index_file)

    def probe_batch(batch: pa.RecordBatch) -> Columns:
        index = DigestIndex(SparkFiles.get(index_file.rpartition("/")[2]))
        paths = batch["path"].to_pylist()
        domains = [
            (row, domain)
            for row, host in enumerate(batch["host"].to_pylist())
            for domain in _iter_domain_suffixes(host, longest_host)
        ]
        candidates = [
            (row, domain + paths[row][:length])
            for (row, domain), domain_flags in zip(
                domains, index.flags([name for _, name in domains])
            )
            if domain_flags
            for length in path_lengths
            if length <= len(paths[row])
        ]
        best_rules = [None] * len(batch)
        best_flags = [0] * len(batch)
        for (row, rule), flags in zip(
            candidates, index.flags([rule for _, rule in candidates])
        ):
            if flags >= _ALLOWS and len(rule) >= len(best_rules[row] or ""):
                best_rules[row], best_flags[row] = rule, int(flags)
        return {name: batch[name] for name in batch.column_names} | {
            "rule": best_rules,
            "flags": best_flags,
        }

    schema = "page_id bigint, host string, path string, rule string, flags int"
    return map_slices(addresses, probe_batch, schema, "path")


def _join_rules(
    addresses: DataFrame, entries: DataFrame, longest_host: int, path_lengths: list[int]
) -> DataFrame:
    max_labels = F.regexp_count(F.right("host", F.lit(longest_host)), F.lit(r"\.")) + 1
    domain = F.expr("substring_index(host, '.', -labels)")
    candidates = (
        addresses.select("host", "path")
        .distinct()
        .withColumn("labels", F.explode(F.sequence(F.lit(1), max_labels)))
        .withColumn("length", F.explode(F.lit(path_lengths)))
        .withColumn("entry", F.concat(domain, F.left("path", "length")))
    )
    longest_match = F.max(F.struct(F.length("entry"), "labels", "entry", "flags"))
    best_rules = (
        lookup(candidates, entries.where(F.col("flags") >= _ALLOWS), ["entry"])
        .where(F.col("flags").isNotNull())
        .groupBy("host", "path")
        .agg(
            longest_match["entry"].alias("rule"), longest_match["flags"].alias("flags")
        )
    )
    return lookup(addresses, best_rules, ["host", "path"])
