"""Fuzzy line deduplication across a corpus, using only DataFrame operations.

Each line is normalised to lower-cased words (runs of letters and digits). Two lines match if their edit similarity,
1 - word-level edit distance / longer length, is at least `min_similarity`. Matches form a graph, and only the first
line of each connected component (group) is kept.

An edit changes only the shingles that overlap it, which bounds how many of a line's shingles can be missing from a
matching line. Lines with more unshared shingles than that are pruned. Each remaining line is compared with one
overlapping line, which finds most groups. The same bound then prunes lines that share too little with other groups.

The few remaining lines go through prefix filtering: each is indexed by its rarest shingles, one more than the bound,
so matching lines always co-occur in the bucket of their rarest shared shingle (Chaudhuri et al., "A Primitive Operator
for Similarity Joins in Data Cleaning", 2006). This gives exact groups without enumerating all pairs within a group:
adjacent lines in each sorted bucket are matched first, and then only lines still in different groups are joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import KEY, corpus_job, with_doc_key, unpack_columns
from tillhouse.llm.expressions import let
from tillhouse.llm.line_overlaps import count_overlaps, shingle_count, hash_shingles
from tillhouse.llm.simhash import replicate_to_tiles
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.lookup import Lookup
from tillhouse.sources.scratch import HASH_WRITE_OPTIONS, keeps_only_result, materialize

# Approximate maximum number of lines on each side of a join tile.
LINES_PER_TILE = 512

# Shingles are counted one shard at a time, so that only one shard is on disk at once.
_NUM_SHARDS = 3

# Parquet options for tokenized lines. Small row groups limit the input size of downstream tasks.
_TOKEN_WRITE_OPTIONS = HASH_WRITE_OPTIONS | {"parquet.block.size": str(8 << 20)}

_POSITION_COLUMNS = [*KEY, "line_no"]
_DIGEST_COLUMNS = ["digest", "second_digest"]

# Each word of a line sets one bit in these longs. A bit set for only one of two lines implies an edit.
_SKETCH_COLUMNS = [f"sketch{index}" for index in range(4)]
_LINE_STATS_COLUMNS = [*_SKETCH_COLUMNS, "n_words", "rarer"]

# The next rarer shingles of an index entry's line. Two lines that share one already co-occur in an earlier bucket.
_PRECEDING_SHINGLE_COLUMNS = ["before", "second_before", "third_before"]

# Long lines are first compared in chunks of this many words.
_EDIT_CHUNK_SIZE = 256


@dataclass(frozen=True)
class LineMatchConfig:
    """The similarity threshold for near-duplicate lines, and the pruning bounds derived from it."""

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be over 0 and at most 1")

    @property
    def shingle_words(self) -> int:
        """The shingle size in words: three, or fewer if the allowed edits could otherwise change every shingle."""
        return max(size for size in (1, 2, 3) if size * (1 - self.min_similarity) <= 1)

    @property
    def screening_shape(self) -> tuple[int, int]:
        """The screening shingle size and padding, chosen so chance overlaps are rare but 20% survive the edits."""
        shingle_size = max(
            (size for size in (2, 3, 4) if size * (1 - self.min_similarity) <= 0.8),
            default=1,
        )
        return shingle_size, min(1, shingle_size - 1)

    def edits_allowed(self, left_length: Column, right_length: Column) -> Column:
        max_length = F.greatest(left_length, right_length)
        return (max_length - F.ceil(max_length * self.min_similarity - 1e-9)).cast(
            "int"
        )

    def shingles_to_lose(
        self, length: Column, shingle_size: int | None = None
    ) -> Column:
        """Return the maximum number of a line's shingles that can be missing from a matching line.

        A longer match allows more edits, but its insertions change fewer shingles.
        """
        return F.floor(
            length * ((shingle_size or self.shingle_words) * (1 - self.min_similarity))
            + 1e-6
        )

    def overlaps_enough(self) -> Column:
        """Check whether a line could have a match, given `n_words` and the nullable `shared` and `repeats` counts."""
        shingle_size, padding = self.screening_shape
        num_unshared = shingle_count(shingle_size, padding) - F.expr(
            "if(shared > 0, shared + coalesce(repeats, 0), 0)"
        )
        return num_unshared <= self.shingles_to_lose(F.col("n_words"), shingle_size)

    def may_link(self, left: Column, right: Column) -> Column:
        """Check from line statistics alone whether two index entries could match, if they share no rarer shingle."""
        max_edits = self.edits_allowed(left["n_words"], right["n_words"])

        def within_bounds(source: Column, target: Column) -> Column:
            insertions = F.greatest(target["n_words"] - source["n_words"], F.lit(0))
            missing = sum(
                F.bit_count(source[name].bitwiseAND(F.bitwise_not(target[name])))
                for name in _SKETCH_COLUMNS
            )
            return (missing + insertions <= max_edits) & (
                source["rarer"] + insertions <= max_edits * self.shingle_words
            )

        return within_bounds(left, right) & within_bounds(right, left)


def dedup_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove exact and near-duplicate lines from `text`, adding `removed_lines` (0-based), `n_removed` and `n_lines`.

    The earliest occurrence in the first document is kept; duplicates within a document are also removed. Lines with no
    letters or digits count as formatting and are always kept, so null and empty texts are unchanged. Lines are compared
    in full, whatever their length. Null ids, duplicate rows, other columns and empty tables are handled as described in
    `tillhouse.llm.documents`: in particular, duplicate rows are not deduplicated against each other.
    """
    removed_indices = F.coalesce("numbers", F.array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.concat_ws(
            "\n", F.transform(retained_indices, lambda number: lines[number])
        )

    lines = F.split("text", "\n")
    return unpack_columns(
        _find_duplicate_lines(docs, match).join(with_doc_key(docs), "left"),
        text=F.when(F.isnull("numbers"), F.col("row.text")).otherwise(
            let(lines, rebuild_text)
        ),
        n_lines=F.size(lines).cast("long"),
        n_removed=F.size(removed_indices).cast("long"),
        removed_lines=removed_indices,
    )


@corpus_job
def _find_duplicate_lines(docs: DataFrame, match: LineMatchConfig) -> Lookup:
    """Return a lookup from document key to the `numbers` of its lines that are not first in their group."""
    lines = materialize(_hash_lines(docs), _TOKEN_WRITE_OPTIONS)
    duplicate_digests = Lookup(
        lines.groupBy("digest").count().filter("count > 1").select("digest"), "digest"
    )
    exact_duplicates = materialize(
        _find_later_duplicates(
            duplicate_digests.join(lines.drop("tokens"), "semi"), *_DIGEST_COLUMNS
        )
    )
    overlapping = _find_overlapping_lines(
        lines, Lookup(exact_duplicates.select("line"), "line"), match
    )
    num_shards = math.ceil(
        _NUM_SHARDS * (_count_words(overlapping) + 1) / (_count_words(lines) + 1)
    )
    near_duplicates = _find_later_duplicates(
        _with_group(
            overlapping.select("line", *_POSITION_COLUMNS),
            _find_components(overlapping, match, num_shards),
        ),
        "group",
    )
    duplicates = exact_duplicates.select(*_POSITION_COLUMNS).unionByName(
        near_duplicates.select(*_POSITION_COLUMNS).distinct()
    )
    return Lookup(
        duplicates.groupBy(*KEY).agg(
            F.sort_array(F.collect_list("line_no")).alias("numbers")
        ),
        *KEY,
    )


def _count_words(lines: DataFrame) -> int:
    return lines.agg(F.sum("n_words")).first()[0] or 0


def _find_later_duplicates(lines: DataFrame, *keys: str) -> DataFrame:
    """Return the `line` id and position of every occurrence after the first for each key."""
    position = F.struct(*_POSITION_COLUMNS)
    first_occurrences = lines.groupBy(*keys).agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    duplicates = Lookup(
        first_occurrences.filter("copies > 1").drop("copies"), *keys
    ).join(lines)
    return duplicates.filter(position != F.col("first")).select(
        "line", *_POSITION_COLUMNS
    )


def _with_group(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `group` column holding each line's component root, defaulting to its own `line` id."""
    joined = Lookup(components.withColumnRenamed("node", "line"), "line").join(
        lines, "left"
    )
    return joined.withColumn("group", F.coalesce("root", "line")).drop("root")


def _tokenize(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{LD}\p{M}]+"), 0)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return a row per line containing words, with a `line` id, hashed `tokens` and a two-column, 128-bit digest."""
    lines = with_doc_key(docs).select(
        *KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    tokenized = lines.select(
        *_POSITION_COLUMNS, F.explode(F.array(_tokenize(F.col("line")))).alias("words")
    ).filter("size(words) > 0")
    return tokenized.selectExpr(
        *_POSITION_COLUMNS,
        "monotonically_increasing_id() AS line",
        "size(words) AS n_words",
        "xxhash64(words) AS digest",
        "xxhash64(size(words), words) AS second_digest",
        f"transform(words, word -> xxhash64(word) & {(1 << 40) - 1}) AS tokens",
    )


@keeps_only_result
def _find_overlapping_lines(
    lines: DataFrame, copies: Lookup, match: LineMatchConfig
) -> DataFrame:
    """Drop exact duplicates (`copies`) and return lines with enough overlap to match, with `repeats` and `partner`."""
    distinct = copies.join(lines, "anti")
    if not copies.fits_broadcast:
        distinct = materialize(distinct, _TOKEN_WRITE_OPTIONS)
    overlap_counts = count_overlaps(
        distinct, *match.screening_shape, match.min_similarity, _NUM_SHARDS
    ).hint("merge")
    candidates = (
        distinct.select("line", "n_words")
        .join(overlap_counts, "line", "left")
        .filter(match.overlaps_enough())
    )
    candidate_lookup = Lookup(candidates.select("line", "repeats", "partner"), "line")
    return materialize(
        candidate_lookup.join(distinct.drop(*_DIGEST_COLUMNS)), _TOKEN_WRITE_OPTIONS
    )


@keeps_only_result
def _find_components(
    lines: DataFrame, match: LineMatchConfig, shares: int
) -> DataFrame:
    """Return the connected components of the match graph, counting shingles in `shares` shards."""
    known = connected_components(_link_similar_partners(lines, match))
    unresolved = _filter_by_singleton_count(
        _find_unresolved_lines(lines, known, match, shares), match, shares
    )
    return _merge_components(known, unresolved, match)


def _link_similar_partners(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return matching (`line`, `partner`) pairs, skipping the edit distance if enough words agree by position."""
    partners = lines.selectExpr(
        "line AS partner", "tokens AS theirs", "partner AS their_partner"
    ).hint("merge")
    left, right = F.col("tokens"), F.col("theirs")
    lengths = F.size(left), F.size(right)
    min_matches = F.greatest(*lengths) - match.edits_allowed(*lengths)
    positional_matches = F.size(
        F.filter(left, lambda token, index: token == F.get(right, index))
    )
    within_distance = let(
        F.array(_encode_line(left), _encode_line(right)),
        lambda pair: _are_similar(pair[0], pair[1], match),
    )
    is_canonical_pair = F.expr("line > partner OR line IS DISTINCT FROM their_partner")
    is_candidate = (F.least(*lengths) >= min_matches) & (
        F.size(left) - F.size(F.array_except(left, right)) >= min_matches
    )
    is_similar = F.when(
        is_canonical_pair & is_candidate,
        (positional_matches >= min_matches) | within_distance,
    )
    return lines.join(partners, "partner").filter(is_similar).select("line", "partner")


@keeps_only_result
def _find_unresolved_lines(
    lines: DataFrame, known: DataFrame, match: LineMatchConfig, shares: int
) -> DataFrame:
    """Return lines whose `known` group overlaps other groups enough that they could have a match outside it."""
    grouped = materialize(
        _with_group(lines.select("line", "n_words", "tokens", "repeats"), known),
        _TOKEN_WRITE_OPTIONS,
    )
    overlap_counts = count_overlaps(
        grouped.withColumn("line", F.col("group")),
        *match.screening_shape,
        match.min_similarity,
        shares,
    )
    with_counts = Lookup(
        overlap_counts.selectExpr("line AS group", "shared"), "group"
    ).join(grouped, "left")
    return materialize(
        with_counts.filter(match.overlaps_enough()).select("line", "n_words", "tokens"),
        _TOKEN_WRITE_OPTIONS,
    )


def _hash_padded_shingles(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return every `shingle` hash of each line, with the line padded at both ends."""
    hashes = hash_shingles(lines, match.shingle_words, match.shingle_words - 1)
    # Truncate to 40 bits to reduce shuffle size; a collision only adds a candidate.
    return hashes.selectExpr("line", "shiftrightunsigned(shingle, 24) AS shingle")


def _find_singleton_shingles(shingles: DataFrame) -> DataFrame:
    """Return the `line` id of each `shingle` that occurs in only one line, shuffling one value per shingle.

    The value is the line id followed by its zero-bit count (a Berger code). A bitwise OR of different ids has fewer
    zero bits but never a smaller count field, so the two agree only if a single line contains the shingle.
    """
    # Shifting the shingle to the high bits puts its random bytes next to the id's, so the rest of the row compresses well.
    by_shingle = shingles.groupBy(F.shiftleft("shingle", 24))
    berger_codes = by_shingle.agg(
        F.expr("bit_or(line * 64 + 63 - bit_count(line)) AS mark")
    )
    return berger_codes.filter(
        "mark & 63 = 63 - bit_count(shiftright(mark, 6))"
    ).selectExpr("shiftright(mark, 6) AS line")


@keeps_only_result
def _filter_by_singleton_count(
    lines: DataFrame, match: LineMatchConfig, shares: int
) -> DataFrame:
    """Drop lines with too many singleton shingles to match. Unlike screening, this is effective on short lines."""

    def count_singletons(shard: int) -> DataFrame:
        shingles = _hash_padded_shingles(lines, match).filter(
            F.col("shingle") % shares == shard
        )
        return materialize(_find_singleton_shingles(shingles).groupBy("line").count())

    singleton_counts = reduce(DataFrame.union, map(count_singletons, range(shares)))
    signed_counts = singleton_counts.union(
        lines.select("line", -match.shingles_to_lose(F.col("n_words")))
    )
    candidates = (
        signed_counts.groupBy("line")
        .agg(F.sum("count").alias("excess"))
        .filter("excess <= 0")
    )
    return materialize(
        Lookup(candidates.select("line"), "line").join(lines, "semi"),
        _TOKEN_WRITE_OPTIONS,
    )


def _find_shared_shingles(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the `line`, `shingle` and total `count` of shared shingles. Most occur twice and so need no join."""
    shingles = _hash_padded_shingles(lines, match)
    aggregations = (
        F.count("*").alias("count"),
        F.min("line").alias("first"),
        F.max("line").alias("last"),
    )
    shingle_stats = materialize(
        shingles.groupBy("shingle").agg(*aggregations).filter("first < last"),
        HASH_WRITE_OPTIONS,
    )
    seen_twice = shingle_stats.filter("count = 2").selectExpr(
        "shingle", "count", "explode(array(first, last)) AS line"
    )
    frequent_shingles = Lookup(
        shingle_stats.filter("count > 2").select("shingle", "count"), "shingle"
    )
    return frequent_shingles.join(shingles).unionByName(seen_twice)


@keeps_only_result
def _build_prefix_index(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Build an inverted index that assigns each `line` to a `bucket` for each of its rarest shingles.

    Each entry records the number of `rarer` shingles and the shared shingles just `before` it. Singleton shingles rank
    first and are counted but not indexed. A bucket is dropped if it has only one line, or if all its lines already
    co-occur in the preceding bucket.
    """
    frequency_window = Window.partitionBy("line").orderBy(F.desc("count"), "shingle")
    preceding_columns = {
        name: F.lead("shingle", offset).over(frequency_window)
        for offset, name in enumerate(_PRECEDING_SHINGLE_COLUMNS, 1)
    }
    ranked = _find_shared_shingles(lines, match).withColumns(
        preceding_columns | {"rank": F.row_number().over(frequency_window)}
    )
    with_lengths = ranked.filter("before IS DISTINCT FROM shingle").join(
        lines.select("line", "n_words").hint("merge"), "line"
    )
    num_rarer = F.col("n_words") + (match.shingle_words - 1) - F.col("rank")
    prefixes = with_lengths.withColumn("rarer", num_rarer).filter(
        F.col("rarer") <= match.shingles_to_lose(F.col("n_words"))
    )
    entries = materialize(
        prefixes.selectExpr(
            "shingle AS bucket", "line", "rarer", *_PRECEDING_SHINGLE_COLUMNS
        ),
        HASH_WRITE_OPTIONS,
    )
    has_new_pairs = F.expr(
        "count(*) > 1 AND (count(before) < count(*) OR min(before) < max(before)) AS needed"
    )
    needed_buckets = Lookup(
        entries.groupBy("bucket").agg(has_new_pairs).filter("needed").select("bucket"),
        "bucket",
    )
    return materialize(
        needed_buckets.join(entries).join(lines.drop("tokens").hint("merge"), "line"),
        HASH_WRITE_OPTIONS,
    )


def _is_first_shared_bucket(left_prefix: str, right_prefix: str) -> Column:
    """Check that two entries, identified by column prefix, share none of their recorded preceding shingles."""
    overlap_sql = " OR ".join(
        f"{left_prefix}{left} = {right_prefix}{right}"
        for left in _PRECEDING_SHINGLE_COLUMNS
        for right in _PRECEDING_SHINGLE_COLUMNS
    )
    return F.expr(f"({overlap_sql}) IS NOT TRUE")


def _build_sketch(number: int) -> Column:
    bit_sql = f"if(pmod(shiftright(token, 6), {len(_SKETCH_COLUMNS)}) = {number}, shiftleft(1L, token & 63), 0L)"
    return F.expr(f"aggregate(tokens, 0L, (bits, token) -> bits | {bit_sql})").alias(
        _SKETCH_COLUMNS[number]
    )


@keeps_only_result
def _candidates(distinct: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return each `entry` that could have a match in its `bucket`, with the `previous` line if those two could match.

    A self semi-join within each bucket prunes most lines without enumerating pairs. Large buckets are salted into
    sub-buckets instead, and all their entries are kept.
    """
    lines = distinct.select(
        "line", "n_words", "tokens", *map(_build_sketch, range(len(_SKETCH_COLUMNS)))
    )
    entries = _build_prefix_index(materialize(lines, _TOKEN_WRITE_OPTIONS), match)
    salt_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / LINES_PER_TILE).alias("pieces")
    )
    salt = F.coalesce(F.pmod(F.xxhash64("bucket", "line"), "pieces") + 1, F.lit(0))
    salted = (
        Lookup(salt_counts.filter("pieces > 1"), "bucket")
        .join(entries, "left")
        .withColumn("piece", salt)
        .drop("pieces")
    )

    def build_entry(side: str) -> Column:
        return F.struct(*(f"{side}.{name}" for name in (*_LINE_STATS_COLUMNS, "line")))

    is_new_pair = F.expr("own.line <> other.line") & _is_first_shared_bucket(
        "own.", "other."
    )
    is_candidate = is_new_pair & match.may_link(
        build_entry("own"), build_entry("other")
    )
    join_condition = F.expr("own.bucket = other.bucket AND own.piece = other.piece") & (
        F.expr("other.piece > 0") | is_candidate
    )
    candidates = (
        salted.alias("own")
        .join(salted.alias("other").hint("merge"), join_condition, "semi")
        .withColumn("entry", build_entry("own"))
    )
    with_previous = candidates.withColumn(
        "previous",
        F.lag("entry").over(Window.partitionBy("bucket", "piece").orderBy("entry")),
    )
    previous_line = F.when(
        match.may_link(F.col("entry"), F.col("previous")), F.col("previous.line")
    )
    return with_previous.select(
        "bucket", *_PRECEDING_SHINGLE_COLUMNS, "entry", previous_line.alias("previous")
    )


def _merge_components(
    known: DataFrame, lines: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Extend and merge the `known` components using all matches among `lines`."""
    candidates = _candidates(lines, match)
    candidate_lines = Lookup(candidates.select("entry.line").distinct(), "line").join(
        lines, "semi"
    )
    encodings = Lookup(
        candidate_lines.select(
            "line", _encode_line(F.col("tokens")).alias("spellings")
        ),
        "line",
    )
    adjacent_pairs = candidates.filter("previous IS NOT NULL").selectExpr(
        "entry.line AS one", "previous AS other"
    )
    components = connected_components(
        known.union(_verify_pairs(adjacent_pairs, encodings, match))
    )
    grouped = _with_group(
        candidates.select("bucket", *_PRECEDING_SHINGLE_COLUMNS, "entry", "entry.line"),
        components,
    )
    return connected_components(
        components.union(_find_cross_group_links(grouped, encodings, match))
    )


def _find_cross_group_links(
    grouped: DataFrame, encodings: Lookup, match: LineMatchConfig
) -> DataFrame:
    """Return pairs of groups that have matching lines in the same bucket.

    Lines with the same group or the same preceding bucket form a cohort (`party`) and need no comparison with each
    other. Each bucket's largest cohort is excluded from the probe side, so a bucket dominated by one takes linear time.
    """
    cohort_keys = F.array(
        F.struct("group", F.lit(None).cast("long").alias("before")),
        F.when(F.isnotnull("before"), F.struct(F.lit(None).alias("group"), "before")),
    )
    members = grouped.select("bucket", F.explode(cohort_keys).alias("party")).filter(
        "party IS NOT NULL"
    )
    by_bucket = members.groupBy("bucket", "party").count().groupBy("bucket")
    bucket_stats = by_bucket.agg(
        F.expr("max(struct(count, party)) AS top"),
        F.expr("sum(nvl2(party.group, count, 0)) AS lines"),
    )
    tile_grids = bucket_stats.filter("lines > top.count").selectExpr(
        "bucket",
        "top.party AS largest",
        f"ceil(lines / {LINES_PER_TILE}) AS across",
        f"ceil((lines - top.count) / {LINES_PER_TILE}) AS down",
    )
    outside_largest_cohort = F.array_position(cohort_keys, F.col("largest")) == 0
    flagged = (
        Lookup(tile_grids, "bucket")
        .join(grouped)
        .withColumn("minor", outside_largest_cohort)
    )
    encoded = encodings.join(flagged)
    num_partitions = int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(df: DataFrame, prefix: str, is_probe: bool) -> DataFrame:
        tiles = replicate_to_tiles(
            df, F.col("entry"), F.col("across"), F.col("down"), F.lit(is_probe)
        )
        prefixed_columns = (
            f"{column} AS {prefix}_{column}"
            for column in ("group", "minor", *_PRECEDING_SHINGLE_COLUMNS, "spellings")
        )
        # Tiles are small but compute-heavy, so repartition explicitly to stop AQE coalescing them into a few tasks.
        return tiles.selectExpr(
            "bucket", "tile", f"entry AS {prefix}", *prefixed_columns
        ).repartition(num_partitions, "bucket", "tile")

    probes = build_join_side(encoded.filter("minor"), "one", True)
    entries = build_join_side(encoded, "other", False)
    pairs = probes.join(entries.hint("merge"), ["bucket", "tile"])
    is_canonical_pair = F.expr(
        "if(other_minor, one_group < other_group, one_group <> other_group)"
    )
    is_candidate = (
        _is_first_shared_bucket("one_", "other_")
        & is_canonical_pair
        & match.may_link(F.col("one"), F.col("other"))
    )
    is_similar = _are_similar(F.col("one_spellings"), F.col("other_spellings"), match)
    return pairs.filter(F.when(is_candidate, is_similar)).select(
        "one_group", "other_group"
    )


def _verify_pairs(
    pairs: DataFrame, encodings: Lookup, match: LineMatchConfig
) -> DataFrame:
    """Return the distinct (`one`, `other`) line pairs that meet the similarity threshold."""
    candidates = pairs.distinct()
    for side in ("one", "other"):
        candidates = encodings.join(candidates.withColumn("line", F.col(side)))
        candidates = candidates.withColumnRenamed("spellings", f"{side}_spellings")
    return candidates.filter(
        _are_similar(F.col("one_spellings"), F.col("other_spellings"), match)
    ).select(*pairs.columns)


def _are_similar(
    left_encodings: Column, right_encodings: Column, match: LineMatchConfig
) -> Column:
    """Check that two lines match under both encodings, since different words may collide in one of them."""

    def within_distance(number: int) -> Column:
        left = left_encodings[number]
        right = right_encodings[number]
        max_edits = match.edits_allowed(F.length(left), F.length(right))
        is_fast_match = (F.length(left) > _EDIT_CHUNK_SIZE) & (
            _edit_distance_upper_bound(left, right) <= max_edits
        )
        return is_fast_match | (
            F.call_function("levenshtein", left, right, max_edits) >= 0
        )

    return within_distance(0) & within_distance(1)


def _edit_distance_upper_bound(left: Column, right: Column) -> Column:
    """Compute an upper bound on edit distance in linear time, so long near-identical lines can skip the exact one."""
    chunks = (
        F.regexp_extract_all(encoded, F.lit(f".{{1,{_EDIT_CHUNK_SIZE}}}"), 0)
        for encoded in (left, right)
    )
    distances = F.zip_with(
        *chunks, lambda x, y: F.levenshtein(F.concat_ws("", x), F.concat_ws("", y))
    )
    return F.aggregate(distances, F.lit(0), lambda acc, x: acc + x)


def _encode_line(tokens: Column) -> Column:
    """Encode a line as two strings, using independent bits of its token hashes."""
    return F.array(
        _encode_tokens_as_chars(tokens, 0), _encode_tokens_as_chars(tokens, 20)
    )


def _encode_tokens_as_chars(tokens: Column, shift: int) -> Column:
    """Map each token hash to one of the 2**20 supplementary code points, so that edit distance is measured in words."""

    def to_code_point(token: Column) -> Column:
        return F.lpad(
            F.hex(F.shiftright(token, shift).bitwiseAND(0xFFFFF) + 0x10000), 8, "0"
        )

    return F.decode(
        F.unhex(F.concat_ws("", F.transform(tokens, to_code_point))), "UTF-32"
    )
