"""Exact and near-duplicate line removal using only built-in Spark functions.

Each line is represented as the set of its lower-cased words. The exact similarity join follows
PPJoin (Xiao, Wang, Lin and Yu, 2008): with words sorted by ascending frequency, two similar sets
must share a prefix word. Candidate pairs are pruned by the length, positional and bitmap filters
(the last from Sandes, Teodoro and Melo, 2017), then verified against their full word sets.

One earlier match is enough to remove a line, so large clusters of near duplicates do not need
pairwise comparison. All sets are first compared with cluster representatives: the earliest set in
each group that shares its lowest word hashes. Sets confirmed as duplicates are marked `settled`,
and the full join skips pairs in which both sets are settled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from fractions import Fraction
from functools import partial, reduce
from itertools import product
from operator import or_
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    contains,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    lower,
    ltrim,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgauge.llm.documents import (
    KEY_COLUMNS,
    apply_findings,
    select_keyed_texts,
    repartition_if_small,
)
from fleetgauge.llm.tasks import save
from fleetgauge.operators.links import join_endpoints
from fleetgauge.operators.skew import join_skewed
from fleetgauge.session import session_settings
from fleetgauge.workspace import Checkpoint

# Word frequencies are counted in at most 2 ** COUNTER_BITS hash buckets. Collisions make the
# ordering of rare words less accurate, which can slow the join but never loses a match.
COUNTER_BITS = 19

# Every counting task shuffles nearly all counters, so coalesce up to this many partitions per task.
_PARTITIONS_PER_COUNT = 8

# A cluster needs at least FAMILY_SETS sets that share their CLUSTER_HASHES lowest word hashes.
FAMILY_SETS = 32
CLUSTER_HASHES = 4

# Maximum number of prefix words to broadcast for cluster representatives.
MAX_REPRESENTATIVE_WORDS = 1 << 18

# To limit disk usage, the join runs in up to `_MAX_PASSES` passes of about this many prefix words.
_WORDS_PER_TURN = 12_000_000
_MAX_PASSES = 4
_WORDS_PER_FILE = 2_000_000

# Sets with at least this many words saturate one bitmap, so they get a second for half their words.
LARGE_SET_THRESHOLD = 80

_SPARK_SETTINGS = {
    # Java lower-cases three times as fast as ICU.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Without ANSI mode, a cast truncates a hash to its low 32 bits, far more cheaply than a lambda.
    "spark.sql.ansi.enabled": "false",
    # Intermediate tables hold mostly hashes, which do not benefit from encoding or compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "-1",
    # Combine the many small intermediate files and partitions into fewer read tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use a shuffled hash join to avoid sorting when all partitions of one side are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Store the counters in a columnar hash map, which uses far less memory than a row-based one.
_COUNT_SETTINGS = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(COUNTER_BITS),
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}

_SET_COLUMNS = ["set_id", "size", "bitmap"]
_FILTER_COLUMNS = [*_SET_COLUMNS, "half_bitmap"]
_LINE_KEY_COLUMNS = [*KEY_COLUMNS, "line"]
_UNPACK_EXPRESSIONS = {
    "size": "shiftright({}, 32)",
    "position": "shiftright({} & 4294967295, 1)",
    "settled": "(({} & 1) = 1)",
}


class WordSetBackend(NamedTuple):
    """The two stages that process every word. `arrow_word_sets` provides a faster backend.

    `word_sets` returns a row for each line that has words: the line key, `words` in any format, a
    set_id shared by equal sets, size, family (the cluster key), a bitmap in which each word toggles
    the bit selected by its hash, and for large sets a half_bitmap of the words with a negative
    hash. `with_prefixes` counts word frequencies across all lines and replaces `words` with
    `prefix`, an integer array of each line's rarest words.
    """

    word_sets: Callable[[DataFrame], DataFrame]
    with_prefixes: Callable[[DataFrame, Column, int], DataFrame]


def find_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, steps: WordSetBackend | None = None
) -> DataFrame:
    """Return doc_id, text_hash, line (0-based) and same_words for lines with an earlier match.

    Lines are split on line feeds, and words on ASCII whitespace. Two lines match if the Jaccard
    similarity of their word sets is at least `threshold`; same_words is true if an earlier line has
    an identical set. Lines are ordered by doc_id, then line number, and a line counts as an earlier
    match even if it is itself a duplicate. Words are identified by 64-bit hashes, and sets by
    128-bit hashes.

    Lines without words never match, so null and empty texts produce no rows. Long texts and lines
    are not truncated. Null ids sort last, texts that share an id are ordered by hash, and rows with
    the same id and text count as one document. Columns other than doc_id and text are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    similarity = Fraction(threshold).limit_denominator(10_000)
    texts = repartition_if_small(select_keyed_texts(docs), *KEY_COLUMNS)
    steps = steps or WordSetBackend(_build_word_sets, _with_prefixes)
    with ExitStack() as stack:
        stack.enter_context(session_settings(docs.sparkSession, _SPARK_SETTINGS))
        with _cached(steps.word_sets(texts)) as lines:
            num_counters = 1 << min(COUNTER_BITS, lines.count().bit_length() + 3)
            prefixed_lines = steps.with_prefixes(
                lines, _prefix_size(similarity), num_counters
            )
            # Checkpoint the sets, since they are read a dozen times, mostly without their prefixes.
            metrics = {
                "words": F.sum(F.size("prefix")),
                "copied": count_if(col("copies") > 1),
            }
            sets_checkpoint = stack.enter_context(
                save(_deduplicate_sets(prefixed_lines), **metrics)
            )
            sets = sets_checkpoint.rows
            prefix_words = sets_checkpoint.figures["words"] or 0
            first_occurrences = sets.filter("copies > 1").select(
                *_SET_COLUMNS, struct(*_LINE_KEY_COLUMNS).alias("first")
            )
            candidate_lines = lines.filter(
                _bloom_might_contain(
                    first_occurrences, "set_id", sets_checkpoint.figures["copied"] or 0
                )
            )
            later_occurrences = join_skewed(
                candidate_lines, first_occurrences, _SET_COLUMNS
            ).filter(struct(*_LINE_KEY_COLUMNS) != col("first"))
            checkpoint = partial(_checkpoint_findings, prefix_words)
            exact_duplicates = checkpoint(
                later_occurrences.select(_LINE_KEY_COLUMNS).distinct()
            ).rows
        verify_pairs = partial(
            _find_duplicate_sets, texts, sets, similarity, checkpoint
        )
        representative_words = _get_representative_words(sets)
        known_duplicates = verify_pairs(
            checkpoint(
                _find_candidate_pairs(
                    _explode_prefix_words(sets), representative_words, similarity
                )
            ).rows
        )
        num_passes = min(_MAX_PASSES, prefix_words // _WORDS_PER_TURN + 1)
        pair_checkpoints = map(
            checkpoint,
            _iter_candidate_pairs(
                sets, known_duplicates, representative_words, similarity, num_passes
            ),
        )
        remaining_duplicates = verify_pairs(
            reduce(DataFrame.union, (pairs.rows for pairs in pair_checkpoints))
        )
    near_duplicates = (
        known_duplicates.union(remaining_duplicates)
        .distinct()
        .select(*_LINE_KEY_COLUMNS, lit(False))
    )
    return exact_duplicates.withColumn("same_words", lit(True)).union(near_duplicates)


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    with_counts: bool = False,
    steps: WordSetBackend | None = None,
) -> DataFrame:
    """Return every row of `docs` with the lines found by `find_duplicate_lines` removed.

    A null text stays null, and a text that loses all its lines becomes empty. Other columns are
    unchanged. `with_counts` adds n_lines, n_same and n_similar: the original line count and the
    numbers of lines removed for having an identical or a similar word set.
    """
    duplicates_by_doc = find_duplicate_lines(docs, threshold, steps).groupBy(
        KEY_COLUMNS
    )
    lines_to_remove = duplicates_by_doc.agg(
        array_agg("line").alias("lines"), count_if("same_words").alias("same")
    )

    def build_output_columns(duplicates: Column) -> dict[str, Column]:
        retained_lines = _with_lines(
            lambda lines: transform(
                array_except(sequence(lit(0), F.size(lines) - 1), duplicates["lines"]),
                lambda line_number: lines[line_number],
            )
        )
        text = when(duplicates.isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        )
        newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
        counts = {
            "n_lines": when(col("text") != "", newline_count + 1).otherwise(0),
            "n_same": coalesce(duplicates["same"], lit(0)),
            "n_similar": coalesce(
                array_size(duplicates["lines"]) - duplicates["same"], lit(0)
            ),
        }
        return {"text": text, **(counts if with_counts else {})}

    return apply_findings(
        docs, _with_hash_join_hint(save(lines_to_remove)), build_output_columns
    )


def _with_hash_join_hint(findings: Checkpoint) -> DataFrame:
    """Hint a shuffled hash join for findings too large to broadcast, to avoid sorting the texts."""
    return (
        findings.rows
        if findings.fits_broadcast()
        else findings.rows.hint("shuffle_hash")
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows on disk, as Parquet writes arrays slowly. Lost partitions are recomputed."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist(blocking=True)


def _checkpoint_findings(prefix_words: int, rows: DataFrame) -> Checkpoint:
    """Checkpoint a result far smaller than the corpus, coalescing it to limit the file count."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return save(rows.coalesce(max(parallelism, prefix_words // _WORDS_PER_FILE)))


def _with_lines(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the text's lines, splitting only once however often they are referenced."""
    return transform(array(split("text", "\n")), func)[0]


def _word_hashes(line: Column) -> Column:
    # Spark searches binary faster than strings, and splits on a space faster than on a regex.
    whitespace_checks = (
        contains(line.cast("binary"), lit(bytes([byte]))) for byte in b"\t\r\v\f"
    )
    normalized = when(
        reduce(or_, whitespace_checks), regexp_replace(line, r"[\t-\r]", " ")
    ).otherwise(line)
    hashes = transform(split(lower(normalized), " "), lambda word: xxhash64(word))
    return array_remove(array_distinct(hashes), xxhash64(lit("")))


def _ceil_times(count: Column, factor: Fraction) -> Column:
    scaled = count.cast("long") * factor.numerator + (factor.denominator - 1)
    return call_function("div", scaled, lit(factor.denominator)).cast("int")


def _prefix_size(min_overlap: Fraction) -> Column:
    """Return the prefix length that guarantees a shared word at overlap fraction `min_overlap`."""
    return col("size") - _ceil_times(col("size"), min_overlap) + 1


def _size_bucket(size: Column) -> Column:
    """Return the bucket for a set size, floor(log2(size))."""
    return F.length(F.bin(size)) - 1


def _line_sort_key() -> Column:
    return struct(isnull("doc_id").alias("no_id"), *_LINE_KEY_COLUMNS).alias("place")


def _build_word_sets(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        *KEY_COLUMNS, posexplode(split("text", "\n")).alias("line", "text")
    )
    lines = (
        lines.filter(ltrim("text", lit(" \t\r\v\f")) != "")
        .select(
            *_LINE_KEY_COLUMNS, sort_array(_word_hashes(col("text"))).alias("hashes")
        )
        .withColumn("words", col("hashes").cast("array<int>"))
    )
    bitmap_sql = (
        "aggregate(words, 0L, (bits, word) -> bits ^ shiftleft({}, word))".format
    )
    half_bitmap = when(
        F.size("hashes") >= LARGE_SET_THRESHOLD,
        expr(bitmap_sql("if(word < 0, 1L, 0L)")),
    )
    return lines.select(
        *_LINE_KEY_COLUMNS,
        "words",
        xxhash64("hashes").alias("set_id"),
        F.size("hashes").alias("size"),
        expr(bitmap_sql("1L")).alias("bitmap"),
        half_bitmap.alias("half_bitmap"),
        F.hash(F.slice("hashes", 1, CLUSTER_HASHES)).alias("family"),
    )


def _with_prefixes(lines: DataFrame, prefix_size: Column, counters: int) -> DataFrame:
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, lines.rdd.getNumPartitions() // _PARTITIONS_PER_COUNT)
    words = (
        lines.select("words").coalesce(num_tasks).select(explode("words").alias("word"))
    )
    # Store each count on a log scale in one byte, so the lookup array fits in the CPU cache.
    log_count = least(floor(8 * log2(F.count("*"))), lit(255)) - 128
    bucket_counts = words.groupBy(col("word").bitwiseAND(counters - 1)).agg(log_count)
    with session_settings(lines.sparkSession, _COUNT_SETTINGS):
        lines = lines.withColumn(
            "counts", _build_lookup_array(bucket_counts, counters, "byte")
        )
    # Spark sorts an array without boxing only if its elements are known to be non-null.
    rank_sql = f"shiftleft(bigint(counts[w & {counters - 1}]), 33) + w"
    sorted_words_sql = f"sort_array(transform(words, w -> coalesce({rank_sql}, 0L)))"
    prefix = F.slice(expr(sorted_words_sql), 1, prefix_size).cast("array<int>")
    return lines.select(*lines.drop("words", "counts").columns, prefix.alias("prefix"))


def _build_lookup_array(entries: DataFrame, length: int, kind: str = "long") -> Column:
    """Collect (index, value) rows into a dense array of bounded `length`, zero-filling gaps."""
    zeros = entries.sparkSession.range(length).withColumn("value", lit(0))
    dense = (
        zeros.union(entries).groupBy("id").agg(F.sum("value").cast(kind).alias("value"))
    )
    values = sort_array(collect_list(struct("id", "value")))["value"]
    return save(dense.agg(values.alias("values"))).rows.scalar()


def _bloom_might_contain(build_df: DataFrame, hash_column: str, count: int) -> Column:
    """Build a single-hash Bloom filter predicate over `count` hashes.

    Applying it before a join keeps most non-matching rows out of the shuffle.
    """
    length = 1 << min(COUNTER_BITS, (count // 4).bit_length())
    index = expr(f"int(shiftright({hash_column}, 6) & {length - 1})")
    bit_mask = expr(f"shiftleft(1L, int({hash_column} & 63))")
    bit_array = _build_lookup_array(
        build_df.groupBy(index).agg(bit_or(bit_mask)), length
    )
    return get(bit_array, index).bitwiseAND(bit_mask) != 0


def _deduplicate_sets(lines: DataFrame) -> DataFrame:
    """Return the first occurrence of each word set, with its occurrence count."""
    return (
        lines.withColumn(
            "details", struct(_line_sort_key(), "half_bitmap", "family", "prefix")
        )
        .groupBy(_SET_COLUMNS)
        .agg(F.min("details").alias("first"), F.count("*").alias("copies"))
        .select(*_SET_COLUMNS, "copies", "first.place.*", "first.*")
        .drop("place", "no_id")
    )


def _explode_prefix_words(sets: DataFrame, *extra_columns: str) -> DataFrame:
    return sets.select(
        *_FILTER_COLUMNS, *extra_columns, posexplode("prefix").alias("position", "word")
    )


def _get_representative_words(sets: DataFrame) -> DataFrame:
    def broadcast_largest_clusters(rows: DataFrame) -> DataFrame:
        return broadcast(
            save(rows.orderBy(desc("members")).limit(MAX_REPRESENTATIVE_WORDS)).rows
        )

    earliest_set_id = min_by("set_id", coalesce("doc_id", lit(2**63 - 1))).alias(
        "set_id"
    )
    clusters = sets.groupBy("family").agg(
        F.count("*").alias("members"), earliest_set_id
    )
    representatives = broadcast_largest_clusters(
        clusters.filter(col("members") >= FAMILY_SETS)
    )
    return broadcast_largest_clusters(
        _explode_prefix_words(sets.join(representatives, "set_id"), "members")
    )


def _find_candidate_pairs(
    a: DataFrame, b: DataFrame, similarity: Fraction, *extra_conditions: str
) -> DataFrame:
    """Return set pairs that share a prefix word and pass all filters and `extra_conditions`.

    The bitmap and positional filters each give a lower bound on the symmetric difference's size.
    """
    numerator = similarity.numerator
    denominator = similarity.denominator
    within_max_difference = f"({{}}) * {numerator + denominator}L <= (a.size + b.size) * {denominator - numerator}L".format
    half_xor = "a.half_bitmap ^ b.half_bitmap"
    conditions = [
        "a.word = b.word",
        within_max_difference("bit_count(a.bitmap ^ b.bitmap)"),
        f"least(a.size, b.size) * {denominator}L >= greatest(a.size, b.size) * {numerator}L",
        within_max_difference(
            "a.size + b.size - 2 * least(a.size - a.position, b.size - b.position)"
        ),
        within_max_difference(
            f"nvl(bit_count({half_xor}) + bit_count({half_xor} ^ a.bitmap ^ b.bitmap), 0)"
        ),
        "a.set_id != b.set_id",
        *extra_conditions,
    ]
    pairs = (
        _pack_columns(a)
        .alias("a")
        .join(
            _pack_columns(b).alias("b"),
            list(map(_rewrite_for_packed_columns, conditions)),
        )
    )
    return pairs.selectExpr(
        "a.set_id AS src_set_id", "b.set_id AS dst_set_id"
    ).distinct()


def _pack_columns(words: DataFrame) -> DataFrame:
    """Pack size, position and settled into one long, since each shuffled column takes 8 bytes."""
    settled_sql = "int(settled)" if "settled" in words.columns else "0"
    packed = expr(f"shiftleft(bigint(size), 32) + 2L * position + {settled_sql}").alias(
        "packed"
    )
    return words.select("word", "set_id", "bitmap", "half_bitmap", packed)


def _rewrite_for_packed_columns(condition: str) -> Column:
    """Rewrite a join condition on aliases a and b to use the output of `_pack_columns`."""
    for side, (name, unpack_template) in product("ab", _UNPACK_EXPRESSIONS.items()):
        condition = condition.replace(
            f"{side}.{name}", unpack_template.format(f"{side}.packed")
        )
    return expr(condition)


def _iter_candidate_pairs(
    sets: DataFrame,
    settled: DataFrame,
    representative_words: DataFrame,
    similarity: Fraction,
    num_passes: int,
) -> Iterator[DataFrame]:
    """Yield each pass's candidate pairs, skipping pairs of known duplicates (`settled`).

    For words in a representative's prefix, known duplicates are indexed under a separate join key
    that only the other sets probe. A pair is joined in the `_size_bucket` of its larger set, so
    each set is indexed in every bucket that could hold a match of equal or greater size.
    """
    join_keys = ["set_id", "text_hash"]
    flagged_sets = sets.join(
        settled.selectExpr(*join_keys, "true AS settled"), join_keys, "left"
    )
    hot_words = broadcast(
        representative_words.selectExpr("word", "true AS crowded").distinct()
    )

    def explode_with_bucket(bucket: Column) -> DataFrame:
        words = _explode_prefix_words(
            flagged_sets.withColumn("band", bucket), "settled", "band"
        )
        return words.join(hot_words, "word", "left").fillna(False)

    size = col("size")
    overlap_ratio = similarity / (1 + similarity)
    probe_subkeys = expr("if(crowded AND NOT settled, array(0L, 1L), array(0L))")
    probes = explode_with_bucket(_size_bucket(size)).withColumn(
        "lane", explode(probe_subkeys)
    )
    max_match_size = expr(
        f"size * {similarity.denominator}L div {max(1, similarity.numerator)}"
    )
    index = explode_with_bucket(
        explode(
            sequence(
                _size_bucket(size), _size_bucket(least(max_match_size, lit(2**31 - 1)))
            )
        )
    )
    # The smaller set of a pair must share a larger fraction of its words, so index fewer of them.
    scaled_min_overlap = (
        size + greatest(size, expr("shiftleft(1L, band)"))
    ) * overlap_ratio.numerator
    index = index.filter(
        (size - col("position")).cast("long") * overlap_ratio.denominator
        >= scaled_min_overlap
    )
    # Each word has many matches: a sort-merge join scans them sequentially, while a hash join
    # fetches them one by one.
    index = index.withColumn("lane", expr("bigint(crowded AND settled)")).hint("merge")
    extra_conditions = (
        "(b.size, b.set_id) < (a.size, a.set_id)",
        "NOT (a.settled AND b.settled)",
    )
    composite_key = expr(f"64 * (word & {2**32 - 1}) + 2 * band + lane")
    for pass_index in range(num_passes):
        sides = (
            side.filter(pmod("word", lit(num_passes)) == pass_index)
            for side in (probes, index)
        )
        sides = (side.withColumn("word", composite_key) for side in sides)
        yield _find_candidate_pairs(*sides, similarity, *extra_conditions)


def _find_duplicate_sets(
    texts: DataFrame,
    sets: DataFrame,
    similarity: Fraction,
    keep: Callable[[DataFrame], Checkpoint],
    pairs: DataFrame,
) -> DataFrame:
    """Verify candidate pairs and return the set_id and sort key of the later set in each match."""
    candidate_ids = pairs.select(
        explode(array(*pairs.columns)).alias("set_id")
    ).distinct()
    sets_by_doc = sets.join(candidate_ids, "set_id").groupBy(KEY_COLUMNS)
    candidates = keep(
        sets_by_doc.agg(collect_list(struct("set_id", "line")).alias("sets"))
    )
    if not candidates.fits_broadcast():
        texts = texts.filter(
            _bloom_might_contain(candidates.rows, "text_hash", candidates.count)
        )
    candidate_docs = apply_findings(
        texts,
        _with_hash_join_hint(candidates),
        lambda findings: {"sets": findings["sets"]},
        "inner",
    )
    sets_with_text = _with_lines(
        lambda lines: transform("sets", lambda s: s.withField("text", lines[s["line"]]))
    )
    candidate_lines = candidate_docs.select(
        *KEY_COLUMNS, inline(sets_with_text)
    ).distinct()
    words = _word_hashes(col("text")).alias("words")

    overlap = F.size(array_intersect("src_words", "dst_words"))
    min_overlap = _ceil_times(
        F.size("src_words") + F.size("dst_words"), similarity / (1 + similarity)
    )
    with _cached(candidate_lines.select("set_id", _line_sort_key(), words)) as lines:
        # Materialize the cache first so the two joins do not each compute it.
        lines.count()
        matches = join_endpoints(pairs, lines, "set_id").filter(overlap >= min_overlap)
        duplicates = matches.selectExpr(
            "if(src_place > dst_place, src_set_id, dst_set_id) AS set_id",
            "greatest(src_place, dst_place) AS place",
        )
        return keep(duplicates.select("set_id", "place.*").distinct()).rows
