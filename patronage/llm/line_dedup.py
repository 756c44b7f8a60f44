"""Near-duplicate line removal with an exact set-similarity join, using only DataFrame operations.

Each line is treated as a set of words. When words are ordered from rare to common, two similar lines must share a
word within a short prefix, so only prefixes are joined. Length, positional and bitmap filters in the join tasks
discard nearly all false candidates, and Jaccard similarity is computed for the rest. See Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008), and Sandes et al., "Bitmap Filter" (2020).

One earlier match is enough to remove a line. Exact duplicates are therefore removed first, and lines in large clusters
are compared with a few early representatives. Lines matched this way are never joined with each other.
"""

import math
import string
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.staging import (
    FOR_HASHES,
    FOR_TEXT,
    KeyBloomFilter,
    Stage,
    bloom_filtered_join,
    kept,
    staging,
    version,
    join_document_results,
)

DEFAULT_THRESHOLD = 0.8

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Listing the ASCII letters is redundant, but avoids a Unicode category lookup for most characters.
_OTHER_SEPARATORS = (
    f"[[^ {string.ascii_lowercase}]&&[^{_WORD_CHARACTERS}]][^{_WORD_CHARACTERS}]*+"
)
# Keep the frequency lookup small, because it is copied into every query plan description.
_FREQUENCY_BUCKET_BITS = 16
_BAND_RATIO = 1.6
_MAX_FANOUT = 3
_WIDE_BITMAP_MIN_WORDS = 64
# Boundaries that split a line's sorted word hashes into four equal ranges of the hash space.
_HASH_RANGE_BOUNDS = (-(1 << 62), 0, 1 << 62)
_EXTRA_PARITY_COLUMNS = ("parity_1", "parity_2", "parity_3")
_LINE_ID_COLUMNS = ("doc_id", "place")
_LINE_SUMMARY_COLUMNS = (*_LINE_ID_COLUMNS, "size", "parity", *_EXTRA_PARITY_COLUMNS)
# Store the token sets uncompressed: they are read about a dozen times and compress poorly.
_SET_STORAGE_OPTIONS = FOR_HASHES | {
    "spark.sql.parquet.compression.codec": "uncompressed"
}


def dedup_lines(
    docs: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    waves: int = 4,
    min_cluster_size: int = 16,
) -> DataFrame:
    """Remove each line of ``text`` whose word-level Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are ordered by ``doc_id`` and then by position in the text. An earlier line counts as a match even if it is
    itself removed. Words are case-insensitive runs of letters and digits, compared by 64-bit hash. Adds a
    ``lines_removed`` column.

    Lines with no words are always kept, and null text stays null. Rows with a null ``doc_id`` cannot be ordered and
    pass through unchanged. Duplicate rows are treated as one document and get the same result. Different texts with
    the same id are ordered by hash.

    The remaining parameters affect only performance. The join runs in ``waves`` passes, each over a subset of the
    vocabulary, to reduce peak scratch disk usage. A cluster is considered large if it has at least
    ``min_cluster_size`` distinct lines.
    """
    joined_df, result_column = join_document_results(
        docs, find_duplicate_lines(docs, threshold, waves, min_cluster_size)
    )
    removed_indices = F.col(result_column)["line_numbers"]

    def drop_removed_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    # Pass the lines as a lambda argument so the text is split once rather than once per line.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), drop_removed_lines)[0]
    return joined_df.withColumns(
        {
            "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
                cleaned_text
            ),
            "lines_removed": F.zeroifnull(F.array_size(removed_indices)),
        }
    ).drop(result_column)


def drop_repeated_lines(
    docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Apply :func:`dedup_lines`, keeping the input schema and dropping documents that lost all their words."""
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    lost_all_words = (F.col("lines_removed") > 0) & ~F.col("text").rlike(
        f"[{_WORD_CHARACTERS}]"
    )
    retained_df = dedup_lines(nested_df, threshold).filter(~lost_all_words)
    return retained_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def find_duplicate_lines(
    docs: DataFrame, threshold: float, waves: int, min_cluster_size: int
) -> DataFrame:
    """Return a materialized table of the zero-based ``line_numbers`` to remove per ``doc_id`` and ``version``."""
    spark = docs.sparkSession
    bounds = _Bounds.of(threshold)
    with staging(spark, "lines", FOR_TEXT) as stage_text, staging(
        spark, "sets", _SET_STORAGE_OPTIONS
    ) as stage:
        lines = stage_text(_explode_lines(docs)).dropna(subset="line_key")
        unique_lines, exact_duplicates = _split_exact_duplicates(lines, stage)
        token_sets = stage(
            _with_prefix(
                _with_size_and_bitmaps(_tokenize_lines(unique_lines)),
                _build_frequency_lookup(unique_lines),
                bounds,
            )
        )
        sketch_matches = _verified(
            stage(_find_sketch_pairs(token_sets, bounds, min_cluster_size, stage)),
            unique_lines,
            bounds,
            stage,
        )
        prefix_matches = _verified(
            _find_prefix_pairs(
                token_sets.drop("sketches"), sketch_matches, bounds, waves, stage
            ),
            unique_lines,
            bounds,
            stage,
        )
        duplicates = exact_duplicates.union(sketch_matches).union(prefix_matches)
        by_document = duplicates.groupBy(
            "doc_id", F.shiftright("place", 32).cast("int").alias("version")
        )
        line_numbers = F.collect_set(
            F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")
        ).alias("line_numbers")
        return kept(by_document.agg(line_numbers), "removed-lines")


@dataclass(frozen=True)
class _Bounds:
    """Filter bounds implied by a Jaccard threshold of ``part / whole``, in exact integer arithmetic."""

    part: Column
    whole: Column

    @classmethod
    def of(cls, threshold: float) -> "_Bounds":
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        ratio = Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        return cls(*(F.lit(value).cast("long") for value in ratio))

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (self.part + self.whole) >= self.part * (size + other_size)

    def prefix_length(self, size: Column) -> Column:
        """Return how many of a line's rarest words are needed to guarantee an overlap with any similar line."""
        return (F.floor(size * (self.whole - self.part) / self.whole) + 1).cast("int")

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        return F.ceil((size + other_size) * self.part / (self.part + self.whole))

    def largest_partner(self, size: Column) -> Column:
        return F.floor(size * self.whole / self.part)

    def allows(self, hamming_distance: Column) -> Column:
        """Check whether a line and an ``other_`` line can be similar given the Hamming distance of their word sets."""
        return hamming_distance * (self.part + self.whole) <= (
            self.whole - self.part
        ) * (F.col("size") + F.col("other_size"))

    def plausible(self) -> Column:
        """Return the bitmap and length filters for a row with the summary columns of a line and an ``other_`` line."""
        size = F.col("size")
        other_size = F.col("other_size")
        return self.allows(_hamming_lower_bound()) & self.reached(
            F.least(size, other_size), size, other_size
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``line``, normalized to lowercase space-separated words, with its hash as ``line_key``.

    ``line_key`` is null for lines with no words. A line is identified by ``doc_id`` and ``place``, which packs the
    text version into the high 32 bits and the line number into the low 32 bits.
    """
    versioned_df = docs.select(
        F.col("doc_id").cast("long"), version().cast("long").alias("version"), "text"
    )
    exploded_df = versioned_df.dropna(subset="doc_id").select(
        "doc_id", "version", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    line_position = F.shiftleft("version", 32) + F.col("number")
    normalized_line = F.trim(F.regexp_replace(F.lower("line"), _OTHER_SEPARATORS, " "))
    lines = exploded_df.select(
        "doc_id", line_position.alias("place"), normalized_line.alias("line")
    )
    return lines.withColumn("line_key", F.when(F.col("line") != "", F.xxhash64("line")))


def _split_exact_duplicates(
    lines: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct line, and the ids of its exact duplicates.

    A Bloom filter keeps most lines that occur only once out of the shuffle.
    """
    duplicate_filter = KeyBloomFilter(
        stage(lines.groupBy("line_key").count().filter(F.col("count") > 1)), "line_key"
    )
    candidates = duplicate_filter.possible(lines, "line_key")
    earliest = F.min(F.struct(*_LINE_ID_COLUMNS, "line")).alias("first")
    first_occurrences = stage(
        candidates.groupBy("line_key").agg(earliest).select("line_key", "first.*")
    )
    joined_df = candidates.join(
        _prefix_other_columns(first_occurrences, "line_key").hint("merge"), "line_key"
    )
    duplicates = joined_df.filter(_is_after_other()).select(*_LINE_ID_COLUMNS)
    return (
        duplicate_filter.impossible(lines, "line_key").unionByName(first_occurrences),
        duplicates,
    )


def _tokenize_lines(lines: DataFrame) -> DataFrame:
    """Return the hashes of each line's distinct words as ``tokens``."""
    hashes = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    return lines.select(
        *_LINE_ID_COLUMNS,
        F.array_except(hashes, F.array(F.xxhash64(F.lit("")))).alias("tokens"),
    )


def _build_frequency_lookup(lines: DataFrame) -> Column:
    """Build a constant array of log-scaled word frequencies, with one entry per hash bucket.

    Any word order gives the same result as long as all lines use it, so bucketing does not affect correctness. It
    keeps the lookup at a fixed size regardless of the vocabulary.
    """
    tokens = lines.select(F.explode(F.split("line", " ")).alias("word")).select(
        F.xxhash64("word").alias("token")
    )
    counts = tokens.groupBy(_token_bucket(F.col("token")).alias("bucket")).count()
    packed_entry = F.col("bucket") * 128 + F.floor(F.log2("count") * 2.5)
    log_frequencies = bytearray(1 << _FREQUENCY_BUCKET_BITS)
    for _, entries in (
        counts.groupBy(F.shiftright("bucket", 5))
        .agg(F.collect_list(packed_entry))
        .collect()
    ):
        for bucket, log_frequency in (divmod(entry, 128) for entry in entries):
            log_frequencies[bucket] = log_frequency
    return F.split(F.lit(" ".join(map(str, log_frequencies))), " ").cast(
        "array<tinyint>"
    )


def _token_bucket(token: Column) -> Column:
    return F.shiftrightunsigned(token, 64 - _FREQUENCY_BUCKET_BITS).cast("int")


def _with_prefix(
    lines: DataFrame, frequency_lookup: Column, bounds: _Bounds
) -> DataFrame:
    """Replace each line's ``tokens`` with ``prefix``, the sorted ranks of its rarest words."""

    def rank_token(token: Column) -> Column:
        log_frequency = F.get(frequency_lookup, _token_bucket(token)).cast("long")
        # Ranks are never null; coalesce marks them non-nullable so Spark can sort them as primitives.
        return F.coalesce(
            F.shiftleft(log_frequency, 40).bitwiseOR(F.shiftrightunsigned(token, 24)),
            F.lit(0),
        )

    prefix = F.slice(
        F.sort_array(F.transform("tokens", rank_token)),
        1,
        bounds.prefix_length(F.col("size")),
    )
    return lines.withColumn("prefix", prefix).drop("tokens")


def _with_size_and_bitmaps(lines: DataFrame) -> DataFrame:
    """Add each line's ``size`` and the bitmaps and sketches that summarize its words in the joins.

    Each word flips one of the 64 bits of ``parity``. Long lines also get a bitmap for three of the four hash ranges.
    Each of the ``sketches`` hashes three adjacent sorted tokens, so similar lines tend to share some of them.
    """
    sentinels = [F.lit(bound).cast("long") for bound in _HASH_RANGE_BOUNDS]
    with_sentinels = lines.withColumn(
        "fenced", F.sort_array(F.concat("tokens", F.array(*sentinels)))
    )
    sentinel_positions = (
        F.array_position("fenced", sentinel).cast("int") for sentinel in sentinels
    )
    with_edges = with_sentinels.withColumn(
        "edges", F.array(F.lit(1), *sentinel_positions, F.size("fenced") + 1)
    )
    edges = [F.col("edges")[index] for index in range(len(sentinels) + 2)]

    def flip_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(token))
        )

    # As columns referenced twice, the slices are computed by codegen rather than by the interpreter that runs lambdas.
    slices = (F.slice("fenced", start, end - start) for start, end in pairwise(edges))
    quarters = {f"quarter_{index}": tokens for index, tokens in enumerate(slices)}
    parities = {
        f"{name}_bits": F.aggregate(name, F.lit(0).cast("long"), flip_bit)
        for name in quarters
    }
    sketch_starts = F.lit(0), *edges[1:-1], F.size("fenced") - 3
    sketches = F.array(
        *(
            F.xxhash64(*(F.get("fenced", start + offset) for offset in range(3)))
            for start in sketch_starts
        )
    )
    quarter_bitmaps = [F.col(name) for name in parities]
    is_long_line = F.col("size") >= _WIDE_BITMAP_MIN_WORDS
    summary_df = with_edges.withColumns(quarters).withColumns(
        {"size": F.size("tokens"), "sketches": sketches, **parities}
    )
    bitmaps = {
        "parity": _xor_bitmaps(quarter_bitmaps),
        **{
            name: F.when(is_long_line, bitmap)
            for name, bitmap in zip(_EXTRA_PARITY_COLUMNS, quarter_bitmaps)
        },
    }
    return summary_df.withColumns(bitmaps).select(
        *_LINE_SUMMARY_COLUMNS, "sketches", "tokens"
    )


def _xor_bitmaps(bitmaps: list[Column]) -> Column:
    return reduce(lambda acc, bitmap: acc.bitwiseXOR(bitmap), bitmaps)


def _hamming_lower_bound() -> Column:
    """Return a lower bound on the Hamming distance of two word sets, using 256 bits if both lines are long, else 64."""
    overall_diff, *quarter_diffs = (
        F.col(name).bitwiseXOR(F.col(f"other_{name}"))
        for name in ("parity", *_EXTRA_PARITY_COLUMNS)
    )
    last_quarter_diff = _xor_bitmaps([overall_diff, *quarter_diffs])
    return F.coalesce(
        sum(map(F.bit_count, quarter_diffs), F.bit_count(last_quarter_diff)),
        F.bit_count(overall_diff),
    )


def _prefix_other_columns(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _is_after_other() -> Column:
    return F.expr(
        "if(doc_id = other_doc_id, place > other_place, doc_id > other_doc_id)"
    )


def _find_sketch_pairs(
    token_sets: DataFrame, bounds: _Bounds, min_cluster_size: int, stage: Stage
) -> DataFrame:
    """Pair each line with the earlier cluster representatives that share a sketch with it.

    A cluster (``family``) is a large group of lines with the same first and last sketch. A single sketch is not enough,
    because common words make unrelated lines share one. Each cluster is split into a few buckets (``branch``), each
    represented by its earliest line (``elder``), so that one outlier does not leave the whole cluster unmatched.
    """
    cluster_key = F.xxhash64(
        F.element_at("sketches", 1), F.element_at("sketches", -1)
    ).alias("family")
    bucket = F.pmod("parity", F.lit(_MAX_FANOUT)).alias("branch")
    large_clusters = stage(
        token_sets.groupBy(cluster_key)
        .count()
        .filter(F.col("count") >= min_cluster_size)
    )
    members = KeyBloomFilter(large_clusters, "family").possible(token_sets, cluster_key)
    representatives = members.groupBy(cluster_key, bucket).agg(
        F.min(F.struct(*_LINE_SUMMARY_COLUMNS, "sketches")).alias("elder")
    )
    representative_sketches = representatives.select(
        "branch", "elder", F.explode("elder.sketches").alias("sketch")
    )
    by_sketch = representative_sketches.groupBy("sketch", "branch").agg(
        F.min("elder").alias("elder")
    )
    representatives = stage(by_sketch.select("sketch", "elder.*").drop("sketches"))
    line_sketches = token_sets.select(
        *_LINE_SUMMARY_COLUMNS, F.explode("sketches").alias("sketch")
    )
    pairs = bloom_filtered_join(
        _prefix_other_columns(representatives, "sketch"), line_sketches, "sketch"
    ).filter(_is_after_other() & bounds.plausible())
    return pairs.select(*_LINE_ID_COLUMNS, "other_doc_id", "other_place").distinct()


def _find_prefix_pairs(
    token_sets: DataFrame,
    known_duplicates: DataFrame,
    bounds: _Bounds,
    waves: int,
    stage: Stage,
) -> DataFrame:
    """Return all (later line, earlier line) pairs that pass the filters, unless the later line is a known duplicate."""
    duplicate_filter = KeyBloomFilter(known_duplicates, *_LINE_ID_COLUMNS)
    duplicate_flags = known_duplicates.withColumn("settled", F.lit(True))
    flagged_df = stage(
        duplicate_filter.possible(token_sets, *_LINE_ID_COLUMNS).join(
            duplicate_flags, list(_LINE_ID_COLUMNS), "left"
        )
    )
    matched_df = flagged_df.filter("settled")
    unmatched_df = duplicate_filter.impossible(
        token_sets, *_LINE_ID_COLUMNS
    ).unionByName(flagged_df.filter(F.isnull("settled")).drop("settled"))

    candidate_dfs = []
    for wave in range(waves):
        # An array literal is not inlined into the generated code, so every pass reuses the code compiled for the first.
        in_wave = F.array_contains(F.lit([wave]), F.col("token") % waves)
        candidate_dfs.append(
            stage(
                _join_and_filter_candidates(
                    _build_probe_prefixes(unmatched_df, in_wave),
                    _build_index_prefixes(token_sets, in_wave, bounds),
                    bounds,
                )
            )
        )
    probe_df = _build_probe_prefixes(matched_df, F.lit(True))
    index_df = KeyBloomFilter(probe_df, "key").possible(
        _build_index_prefixes(unmatched_df, F.lit(True), bounds), "key"
    )
    candidate_dfs.append(stage(_join_and_filter_candidates(probe_df, index_df, bounds)))
    return stage(
        reduce(DataFrame.union, candidate_dfs)
        .join(known_duplicates, list(_LINE_ID_COLUMNS), "left_anti")
        .distinct()
    )


def _size_band(size: Column) -> Column:
    return F.floor(F.log(size) / math.log(_BAND_RATIO)).cast("int")


def _band_min_size(band: Column) -> Column:
    """Return the smallest size in a band. Borderline values round down, which is safe as it only lengthens a prefix."""
    return F.ceil(F.exp(band * math.log(_BAND_RATIO)) - 0.001)


def _explode_prefix_tokens(
    banded_df: DataFrame, prefix: Column, token_filter: Column
) -> DataFrame:
    """Return one row per prefix token that passes ``token_filter``, with ``rest`` counting the tokens from it onwards.

    The join ``key`` packs token and band into one integer, which Spark sorts several times faster than two columns.
    """
    tokens = banded_df.select(
        *_LINE_SUMMARY_COLUMNS, "band", F.posexplode(prefix).alias("position", "token")
    ).filter(token_filter)
    remaining_tokens = F.col("size") - F.col("position")
    join_key = F.shiftleft("token", 7) + F.col("band")
    return tokens.select(
        *_LINE_SUMMARY_COLUMNS, remaining_tokens.alias("rest"), join_key.alias("key")
    )


def _build_probe_prefixes(token_sets: DataFrame, token_filter: Column) -> DataFrame:
    return _explode_prefix_tokens(
        token_sets.withColumn("band", _size_band(F.col("size"))),
        F.col("prefix"),
        token_filter,
    )


def _build_index_prefixes(
    token_sets: DataFrame, token_filter: Column, bounds: _Bounds
) -> DataFrame:
    """Emit the shorter prefix needed to match lines of equal or greater size, once per size band they can fall in."""
    size = F.col("size")
    banded_df = token_sets.withColumn(
        "band",
        F.explode(
            F.sequence(_size_band(size), _size_band(bounds.largest_partner(size)))
        ),
    )
    min_overlap = bounds.least_overlap(
        size, F.greatest(size, _band_min_size(F.col("band")))
    )
    return _explode_prefix_tokens(
        banded_df,
        F.slice("prefix", 1, (size - min_overlap + 1).cast("int")),
        token_filter,
    )


def _join_and_filter_candidates(
    probe_df: DataFrame, index_df: DataFrame, bounds: _Bounds
) -> DataFrame:
    size = F.col("size")
    other_size = F.col("other_size")
    is_canonical_order = (size > other_size) | (
        (size == other_size) & _is_after_other()
    )
    # At the rarest shared token, the overlap cannot exceed the number of tokens remaining in either line.
    positional_filter = bounds.reached(F.least("rest", "other_rest"), size, other_size)
    joined_df = probe_df.join(
        _prefix_other_columns(index_df, "key").hint("merge"), "key"
    )
    candidates = joined_df.filter(
        bounds.allows(F.bit_count(F.col("parity").bitwiseXOR(F.col("other_parity"))))
    )
    id_columns = [*_LINE_ID_COLUMNS, "other_doc_id", "other_place"]
    column_pairs = zip(id_columns, id_columns[2:] + id_columns[:2])
    later_first = (
        F.when(_is_after_other(), F.col(name))
        .otherwise(F.col(swapped_name))
        .alias(name)
        for name, swapped_name in column_pairs
    )
    # A filter would be pushed into the join condition, whose columns Spark reads in full for every key match.
    pair = F.when(
        is_canonical_order & bounds.plausible() & positional_filter,
        F.array(F.struct(*later_first)),
    )
    return candidates.select(F.inline(pair)).distinct()


def _verified(
    pairs: DataFrame, lines: DataFrame, bounds: _Bounds, stage: Stage
) -> DataFrame:
    """Return the later line of each pair whose exact similarity meets the threshold. ``lines`` must be unique by id."""
    line_ids = pairs.select(*_LINE_ID_COLUMNS).union(
        pairs.select("other_doc_id", "other_place")
    )
    # Both joins use the tokens under the same column names, so Spark computes and shuffles them only once.
    tokens_df = _tokenize_lines(
        KeyBloomFilter(line_ids, *_LINE_ID_COLUMNS).possible(lines, *_LINE_ID_COLUMNS)
    )
    with_own_tokens = (
        pairs.join(tokens_df, list(_LINE_ID_COLUMNS))
        .withColumnRenamed("tokens", "own_tokens")
        .alias("pair")
    )
    with_both_tokens = with_own_tokens.join(
        tokens_df.alias("other"),
        [F.col(f"other_{name}") == F.col(f"other.{name}") for name in _LINE_ID_COLUMNS],
    )
    overlap = F.size(F.array_intersect("own_tokens", "other.tokens"))
    is_similar = bounds.reached(overlap, F.size("own_tokens"), F.size("other.tokens"))
    return stage(
        with_both_tokens.filter(is_similar)
        .select(*(f"pair.{name}" for name in _LINE_ID_COLUMNS))
        .distinct()
    )
