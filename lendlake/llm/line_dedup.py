"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

This is a segment-partition join (Li et al., "Pass-Join", 2011) implemented with DataFrame functions only. Each line is
split into one more segment than its edit budget, so a near duplicate must contain at least one segment unchanged. Lines
probe the segments of every length class they could match, at each offset that edits could have shifted them to, and
candidates are verified by edit distance.

Exact duplicates are removed first, using hashes alone. Segment hashes then identify lines that share a segment, and
character histograms prune those candidates; only the remainder are compared as text. Their keys are first combined into
key groups (``family``) to avoid shuffling a line's text once per segment. The join is a semi-join, so it stops at a
line's first match and never materializes pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.edit_distance import (
    banded_distance,
    encode_code_points,
    is_within_distance,
)
from lendlake.llm.frames import Workspace, broadcast_if_small, document_key, stored

# Probes are shuffled in this many sequential passes to limit disk usage.
_NUM_PASSES = 4
# Minimum characters of a segment kept in its key, and maximum characters omitted. Neither affects results.
_KEY_WIDTH, _MOST_SLACK = 20, 12
# Shorter keys need fewer sort passes. Key collisions only add candidates.
_KEY_BITS = 48
_BANDS_PER_DOUBLING = 4
_HISTOGRAM_COLUMNS = [f"tally_{number}" for number in range(4)]
_HISTOGRAM_BIN_BITS = 15
_MAX_BIN_COUNT = 2**_HISTOGRAM_BIN_BITS - 1
# Characters counted per step, using three bits per histogram bin.
_HISTOGRAM_STEP = 7
# A single task compares a key's histograms, for keys with up to this multiple of LineMatchConfig.crowd lines.
_HUGE_KEY_FACTOR = 64
# Maximum rows and columns in a key group's grid of comparison tiles, which bounds text replication.
_MAX_TILES = 16


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as duplicates. Lengths and edits are measured in code points."""

    # The maximum edit distance is the larger of max_edits and edits_per_hundred percent of the shorter line's length.
    max_edits: int = 3
    edits_per_hundred: int = 3
    # Shorter lines only match exactly, because a few edits would change their meaning.
    min_near_length: int = 40
    # Skew threshold: comparisons are split up when more lines than this share a segment. Does not affect results.
    crowd: int = 256

    def budget(self, length: Column) -> Column:
        """Return the maximum edit distance allowed for a line of the given length."""
        return F.greatest(
            (length.cast("long") * self.edits_per_hundred / 100).cast("int"),
            F.lit(self.max_edits),
        )


def remove_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``docs`` (``doc_id``, ``text``) with duplicate lines removed from ``text``.

    Text is split on line feeds. A line is removed if it matches any earlier line in the corpus, even one that is itself
    removed. Lines are ordered by ``doc_id``, then by position in the document. ``removed_lines`` lists the zero-based
    numbers of the removed lines. Whitespace-only lines are always kept.

    Null and empty texts are unchanged, and long texts and lines are compared without truncation. Null ids sort first,
    rows with the same id are ordered by a hash of their text, and duplicate rows count as one document and get the same
    result. Other columns pass through, except that ``removed_lines`` is overwritten. Empty input yields empty output.
    """
    texts = docs.select(document_key(), "text")
    with Workspace() as workspace:
        positions = _find_duplicate_positions(texts, matching, workspace)
        removed = stored(
            positions.groupBy("doc").agg(
                F.sort_array(F.collect_set("number")).alias("numbers")
            )
        )

    removed_numbers = F.coalesce("numbers", F.array())
    rows = docs.select(document_key(), F.struct("*").alias("row")).join(
        broadcast_if_small(removed), "doc", "left"
    )
    rows = rows.withColumn(
        "lines", F.when(F.col("numbers").isNotNull(), F.split("row.text", "\n"))
    )
    retained_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_numbers
    )
    deduped_text = F.array_join(
        F.transform(retained_numbers, lambda number: F.get("lines", number)), "\n"
    )
    text = F.when(F.col("numbers").isNull(), F.col("row.text")).otherwise(deduped_text)
    row = (
        F.col("row").withField("text", text).withField("removed_lines", removed_numbers)
    )
    return rows.select(row.alias("row")).select("row.*")


def _find_duplicate_positions(
    texts: DataFrame, matching: LineMatchConfig, workspace: Workspace
) -> DataFrame:
    """Return the ``doc`` and line ``number`` of every line to remove."""
    with Workspace() as scratch:
        lines = scratch.store(_extract_nonblank_lines(texts))
        exact_duplicates = workspace.store(_find_exact_duplicates(lines, scratch))
        long_lines = _distinct_long_lines(lines, exact_duplicates, matching, scratch)
        passes = (
            _build_index_entries(long_lines, matching, i).select("key", "id", "indexed")
            for i in range(_NUM_PASSES)
        )
        hits = [
            scratch.store(_merge_equivalent_keys(_filter_shared_keys(df), matching))
            for df in passes
        ]
        tallies = workspace.store(
            _tallies(_select_lines_for_histograms(long_lines, hits, scratch))
        )
        entries = _filter_candidates(hits, tallies, matching, workspace)
        candidates = _select_lines_with_entries(entries, long_lines, workspace)
    skewed_keys = _find_skewed_keys(entries, candidates, matching, workspace)
    if not skewed_keys.isEmpty():
        entries = _split_skewed_keys(
            entries, candidates, tallies, skewed_keys, matching, workspace
        )
    near_duplicates = _find_near_duplicate_lines(
        candidates.join(tallies.drop("length"), "id"), entries, matching, workspace
    )
    return (
        exact_duplicates.filter("is_elsewhere")
        .select("place.*")
        .union(near_duplicates.select("place.*"))
    )


def _extract_nonblank_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a unique ``id``. Identical lines share ``hash`` and ``check``."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(
        (F.ascii("line") > ord(" ")) | F.col("line").rlike(r"\S")
    ).select(
        F.monotonically_increasing_id().alias("id"),
        F.struct("doc", "number").alias("place"),
        F.xxhash64("line").alias("hash"),
        F.hash("line").alias("check"),
        F.length("line").alias("length"),
        "line",
    )


def _find_exact_duplicates(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Return all but the first occurrence of each line. ``is_elsewhere`` is false at that occurrence's own position."""
    duplicate_hashes = workspace.store(
        lines.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = workspace.store(
        lines.drop("line").join(
            broadcast_if_small(duplicate_hashes), "hash", "left_semi"
        )
    )
    originals = workspace.store(
        candidates.groupBy("hash", "check").agg(
            F.min(F.struct("place", "id")).alias("first")
        )
    )
    duplicates = candidates.join(
        broadcast_if_small(originals), ["hash", "check"]
    ).filter(F.col("id") != F.col("first.id"))
    return duplicates.select(
        "id",
        "length",
        "place",
        (F.col("place") != F.col("first.place")).alias("is_elsewhere"),
    )


def _distinct_long_lines(
    lines: DataFrame,
    duplicates: DataFrame,
    matching: LineMatchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the distinct lines that are long enough for near-duplicate matching.

    If the result has to be materialized, it replaces everything else in ``workspace``.
    """
    is_long = F.col("length") >= matching.min_near_length
    lines = lines.filter(is_long).drop("hash")
    duplicate_ids = workspace.store(duplicates.filter(is_long).select("id"))
    if (broadcast_ids := broadcast_if_small(duplicate_ids)) is not duplicate_ids:
        lines = lines.join(broadcast_ids, "id", "left_anti")
    else:
        with workspace.pop_all():
            lines = _join_in_passes(lines, duplicate_ids, "left_anti", workspace)
    return lines.withColumns(
        {
            "budget": matching.budget(F.col("length")),
            "indexed": F.lit(True),
            "cut": F.lit(0),
        }
    )


def _join_in_passes(
    lines: DataFrame, ids: DataFrame, how: str, workspace: Workspace
) -> DataFrame:
    """Join on ``id`` and materialize the result, shuffling only a fraction of the text in each pass."""
    filters = (F.col("id") % _NUM_PASSES == i for i in range(_NUM_PASSES))
    return reduce(
        DataFrame.union,
        [
            workspace.store(lines.filter(cond).join(ids.filter(cond), "id", how))
            for cond in filters
        ],
    )


def _encode_code_units(lines: DataFrame) -> DataFrame:
    """Encode ``line`` as the low two bytes of each code point, which is fast to search and enough to find candidates.

    This equals UTF-16 unless the line has characters outside the Basic Multilingual Plane.
    """
    all_bytes = F.decode(encode_code_points("line"), "ISO-8859-1")
    low_bytes = F.encode(F.regexp_replace(all_bytes, "(?s)..(..)", "$1"), "ISO-8859-1")
    units = F.when(
        _code_unit_length(F.col("units")) == F.col("length"), F.col("units")
    ).otherwise(low_bytes)
    return (
        lines.withColumn("units", F.encode("line", "UTF-16BE"))
        .withColumn("line", units)
        .drop("units")
    )


def _code_unit_length(units: Column) -> Column:
    return F.shiftright(F.octet_length(units), 1)


def _slice_code_units(units: Column, offset: Column, count: Column) -> Column:
    return F.substring(
        units, F.shiftleft(offset, 1).bitwiseOR(1), F.shiftleft(count, 1)
    )


def _assign_length_bands(lines: DataFrame, pass_index: int | None) -> DataFrame:
    """Assign each line to its own length ``band`` for ``probing`` and, if indexed, to all bands within its edit budget.

    Passes are split by band, so most lines are segmented in only one pass.
    """
    length, budget, band = map(F.col, ("length", "budget", "band"))
    band_range = F.sequence(
        _length_band(length - budget), _length_band(length + budget)
    )
    bands = lines.withColumn("band", F.explode(band_range)).withColumn(
        "probing", band == _length_band(length)
    )
    bands = bands.filter(F.col("probing") | F.col("indexed"))
    # Unlike a scalar, an array literal is not inlined by codegen, so the generated code compiles once for all passes.
    return (
        bands
        if pass_index is None
        else bands.filter(F.array_contains(F.lit([pass_index]), band % _NUM_PASSES))
    )


def _build_probe_windows(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Extract the window of ``characters`` to search for each segment that a near duplicate could have.

    Segments are laid out alternately from the start and end of the line, with a ``width`` that depends only on the
    length class. Two near duplicates share an unchanged segment with no more edits than segments between it and its end
    of the line, which bounds the ``shifts`` to try. Where windows would overlap, segments share a ``label`` and each
    offset is tried once, so probes grow at most linearly with the text. The line's own segment is at shift ``home``.
    """
    length, budget, segment, width = map(
        F.col, ("length", "budget", "segment", "width")
    )
    widths = (
        _segment_width(length + delta, F.col("cut"), matching)
        for delta in (0, -budget, budget)
    )
    classes = _encode_code_units(lines).select(
        "*", F.posexplode(F.array_distinct(F.array(*widths))).alias("rank", "width")
    )
    classes = classes.filter(F.col("probing") | (F.col("rank") == 0))
    segments = classes.withColumn("segment", F.explode(F.sequence(F.lit(0), budget)))

    half_width = F.shiftright(width, 1)
    num_outer_segments = F.shiftright(segment, 1)
    from_start = segment % 2 == 0
    label = F.least(segment, 2 * half_width + segment % 2)
    outward_shift = F.when(
        F.col("probing"), F.least(num_outer_segments, half_width)
    ).otherwise(0)
    inward_shift = F.when(
        F.col("probing") & (segment + 2 > budget), num_outer_segments
    ).otherwise(outward_shift)
    own_shift = F.when(from_start, outward_shift).otherwise(inward_shift)
    start = (
        F.when(from_start, num_outer_segments * width).otherwise(
            _code_unit_length(F.col("line")) - (num_outer_segments + 1) * width
        )
        - own_shift
    )
    window_columns = {
        "label": label,
        "first": start,
        "home": F.when(F.col("indexed") & (F.col("rank") == 0), own_shift),
        "shifts": outward_shift + inward_shift,
        "slack": F.when(label < 2, 0).otherwise(
            F.least(F.greatest(width - _KEY_WIDTH, F.lit(0)), F.lit(_MOST_SLACK))
        ),
        "characters": _slice_code_units(
            F.col("line"), start, outward_shift + width + inward_shift
        ),
    }
    return segments.withColumns(window_columns).drop("line")


def _segment_width(length: Column, cut: Column, matching: LineMatchConfig) -> Column:
    """Return the largest segment width that fits, truncated to four significant bits so most lines probe one class.

    A line with ``cut`` characters removed keeps its original edit budget. The budget is not rounded down here, so the
    width never decreases as the length increases.
    """
    length = F.greatest(length, F.lit(0)).cast("long")
    budget_hundredths = F.greatest(
        (length + cut) * matching.edits_per_hundred, F.lit(100 * matching.max_edits)
    )
    max_width = (100 * length / (budget_hundredths + 100)).cast("int")
    dropped_bits = F.log2(F.greatest(max_width, F.lit(8)) + 0.5).cast("int") - 3
    return max_width.bitwiseAND(F.call_function("shiftleft", F.lit(-1), dropped_bits))


def _length_band(length: Column) -> Column:
    return (F.log2(F.greatest(length, F.lit(1))) * _BANDS_PER_DOUBLING).cast("int")


def _searchable_slice(shift: Column, count: Column) -> Column:
    """Return a slice of the probe window as a string that can be searched for spaces.

    The search is bytewise, so a few other characters also count as spaces, regardless of their position.
    """
    return _slice_code_units(F.col("characters"), shift, count).cast("string")


def _count_chars_before_space(characters: Column, number: Column) -> Column:
    """Count the characters of a ``_searchable_slice`` before its nth space (1-based), or all if it has fewer spaces."""
    return _code_unit_length(
        F.call_function("substring_index", characters, F.lit(" "), number)
    )


def _build_index_entries(
    lines: DataFrame, matching: LineMatchConfig, pass_index: int | None = None
) -> DataFrame:
    """Return one row per probe, with its ``key``, ``start`` and ``width``. Only a line's own segments stay ``indexed``.

    A segment's key omits ``slack`` characters: it starts at the first space, or else as late as possible. Identical
    segments therefore still get identical keys, while all shifts within a word share one key, generated once. Keys also
    include the length band. A line probes its own band and is indexed in every band within its edit budget.
    """
    shift, shifts, slack, own_shift, word, end = map(
        F.col, ("shift", "shifts", "slack", "home", "word", "end")
    )
    prefix = _searchable_slice(F.lit(0), shifts)
    num_spaces = F.octet_length(prefix) - F.octet_length(F.replace(prefix, F.lit(" ")))
    window_columns = {
        "home": own_shift
        + _count_chars_before_space(_searchable_slice(own_shift, slack), F.lit(1)),
        "head": _searchable_slice(F.lit(0), shifts + slack),
        "key": F.xxhash64("label", slack, "band"),
        "width": F.col("width") - slack,
    }
    words = _build_probe_windows(
        _assign_length_bands(lines, pass_index), matching
    ).withColumns(window_columns)
    words = words.withColumn("word", F.explode(F.sequence(F.lit(0), num_spaces)))
    words = words.withColumn("end", _count_chars_before_space(F.col("head"), word + 1))
    word_start = F.when((word == 0) | (end <= slack), 0).otherwise(
        _count_chars_before_space(F.col("head"), word) + 1
    )
    probes = words.withColumn(
        "shift", F.explode(F.sequence(F.least(word_start + slack, end), end))
    )
    key = F.xxhash64(
        "key", _slice_code_units(F.col("characters"), shift, F.col("width"))
    ).bitwiseAND(2**_KEY_BITS - 1)
    return probes.withColumns(
        {
            "key": key,
            "start": F.col("first") + shift,
            "indexed": shift.eqNullSafe(own_shift),
        }
    )


def _select_lines_for_histograms(
    lines: DataFrame, hits: list[DataFrame], workspace: Workspace
) -> DataFrame:
    """Return the lines that share a key, or all lines if filtering would require shuffling the text."""
    candidate_ids = workspace.store(
        reduce(DataFrame.union, hits).select("id").distinct()
    )
    broadcast_ids = broadcast_if_small(candidate_ids)
    return (
        lines
        if broadcast_ids is candidate_ids
        else lines.join(broadcast_ids, "id", "left_semi")
    )


def _tallies(lines: DataFrame) -> DataFrame:
    """Compute a character histogram for each line, hashing characters into bins and packing four bins per long.

    Only a prefix of a very long line is counted, to avoid overflow. One edit still changes the counts by at most two.
    """
    encoded = _encode_code_units(lines.select("id", "length", "line"))
    prefix_length = F.least("length", F.lit(_MAX_BIN_COUNT))
    steps = encoded.withColumn(
        "skipped",
        F.explode(F.sequence(F.lit(0), prefix_length - 1, F.lit(_HISTOGRAM_STEP))),
    )
    increments = [
        F.lit(1 << field * _HISTOGRAM_BIN_BITS + 3 * i)
        for i in range(len(_HISTOGRAM_COLUMNS))
        for field in range(4)
    ]

    def bin_increment(position: Column) -> Column:
        bin_index = F.hash(
            _slice_code_units(F.col("line"), position, F.lit(1))
        ).bitwiseAND(4 * len(_HISTOGRAM_COLUMNS) - 1)
        return F.when(
            position < prefix_length, F.get(F.array(*increments), bin_index)
        ).otherwise(0)

    steps = steps.withColumn(
        "marks",
        sum(bin_increment(F.col("skipped") + i) for i in range(_HISTOGRAM_STEP)),
    )
    field_mask = sum(0b111 << field * _HISTOGRAM_BIN_BITS for field in range(4))
    sums = (
        F.sum(F.shiftright("marks", 3 * i).bitwiseAND(field_mask))
        for i in range(len(_HISTOGRAM_COLUMNS))
    )
    return steps.groupBy("id", "length").agg(
        *(total.alias(name) for total, name in zip(sums, _HISTOGRAM_COLUMNS))
    )


def _unpack_histogram(side: str) -> list[Column]:
    fields = (
        F.shiftright(f"{side}.{name}", i * _HISTOGRAM_BIN_BITS)
        for name in _HISTOGRAM_COLUMNS
        for i in range(4)
    )
    return [field.bitwiseAND(_MAX_BIN_COUNT) for field in fields]


def _may_be_near_duplicate(matching: LineMatchConfig) -> Column:
    """Check whether the lengths and histograms of join sides ``one`` and ``other`` are within the edit budget.

    An edit decrements at most one bin and increments at most one, so neither line's surplus can exceed the edit
    distance. The histograms' L1 distance is the sum of both surpluses, and their totals differ as much as those do.
    """
    left_length = F.col("one.length")
    right_length = F.col("other.length")
    budget = matching.budget(F.least(left_length, right_length))
    l1_distance = sum(
        F.abs(left - right)
        for left, right in zip(_unpack_histogram("one"), _unpack_histogram("other"))
    )
    total_diff = F.abs(
        F.least(left_length, F.lit(_MAX_BIN_COUNT))
        - F.least(right_length, F.lit(_MAX_BIN_COUNT))
    )
    return F.when(F.abs(left_length - right_length) > budget, False).otherwise(
        l1_distance + total_diff <= 2 * budget
    )


def _filter_candidates(
    hits: Iterable[DataFrame],
    tallies: DataFrame,
    matching: LineMatchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Filter each pass's shared-key entries to those that may have a near duplicate, and union the results."""
    return reduce(
        DataFrame.unionByName,
        [workspace.store(_with_a_similar_line(df, tallies, matching)) for df in hits],
    )


def _materialize_each_pass(passes: Iterable[DataFrame]) -> Iterator[DataFrame]:
    """Yield each pass as a materialized DataFrame that is valid only until the next one is requested."""
    for df in passes:
        with Workspace() as workspace:
            yield workspace.store(df)


def _filter_shared_keys(entries: DataFrame) -> DataFrame:
    """Return one row per line and key, for indexed keys shared by multiple lines, with the line count in ``members``.

    Nearly all keys occur once, so entries are shuffled as two integers and only counted until those keys are dropped.
    """
    key_window = Window.partitionBy("key")
    entry = F.col("entry")
    packed = entries.withColumn(
        "entry", F.shiftleft("id", 1) + F.col("indexed").cast("long")
    ).drop("id", "indexed")
    repeated = packed.withColumn("entries", F.count("*").over(key_window)).filter(
        F.col("entries") > 1
    )
    deduped = repeated.withColumn("id", F.shiftright(entry, 1)).groupBy(
        *entries.drop("indexed").columns
    )
    deduped = deduped.agg(F.max(entry.bitwiseAND(1) == 1).alias("indexed"))
    deduped = deduped.withColumn(
        "members",
        F.when(F.max("indexed").over(key_window), F.count("*").over(key_window)),
    )
    return deduped.filter(F.col("members") > 1)


def _merge_equivalent_keys(hits: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Merge keys that have the same set of lines, as most keys of two near duplicates do. No candidate pair is lost.

    Merged keys are negative and no longer identify a segment. Huge keys are unchanged, so their segments can be found.
    """
    merged_key = (
        F.bit_xor(F.xxhash64("id")).over(Window.partitionBy("key")).bitwiseOR(-(2**63))
    )
    merged = hits.withColumn(
        "key", F.when(_is_huge_key(matching), F.col("key")).otherwise(merged_key)
    )
    return merged.groupBy("key", "id").agg(
        *(F.max(name).alias(name) for name in ("indexed", "members"))
    )


def _is_huge_key(matching: LineMatchConfig) -> Column:
    return F.col("members") > _HUGE_KEY_FACTOR * matching.crowd


def _with_a_similar_line(
    hits: DataFrame, tallies: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Drop entries whose length or histogram rules out a match with every other line that shares their key.

    Keys with too many members to compare in one task are passed through unfiltered.
    """
    is_huge = _is_huge_key(matching)
    candidates = hits.filter(~is_huge).drop("members").join(tallies, "id")
    is_pair = (F.col("one.indexed") | F.col("other.indexed")) & (
        F.col("one.id") != F.col("other.id")
    )
    is_similar = F.when(is_pair, _may_be_near_duplicate(matching)).otherwise(False)
    same_key = F.col("one.key") == F.col("other.key")
    similar = candidates.alias("one").join(
        candidates.alias("other"), same_key & is_similar, "left_semi"
    )
    return (
        hits.filter(is_huge)
        .drop("members")
        .unionByName(similar.drop("length", *_HISTOGRAM_COLUMNS))
    )


def _select_lines_with_entries(
    entries: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the lines that have an index entry, joining in passes if there are too many ids to broadcast."""
    candidate_ids = workspace.store(entries.select("id").distinct())
    if (broadcast_ids := broadcast_if_small(candidate_ids)) is not candidate_ids:
        return workspace.store(lines.join(broadcast_ids, "id", "left_semi"))
    return _join_in_passes(lines, candidate_ids, "left_semi", workspace)


def _find_near_duplicate_lines(
    lines: DataFrame,
    entries: DataFrame,
    matching: LineMatchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the position (``place``) of each line that is within the edit budget of an earlier line.

    Each pair is compared in a single tile of the smallest key group that it shares.
    """
    members = workspace.store(_assign_key_groups(entries, workspace))
    groups_by_line = members.groupBy("id").agg(
        F.sort_array(
            F.collect_list(F.struct("lines", "family", "members", "indexed"))
        ).alias("families"),
        F.collect_list(F.when(F.col("indexed"), F.col("family"))).alias("indexed_in"),
    )
    lines = workspace.store(
        lines.drop("indexed", "cut").join(groups_by_line, "id")
    ).select("*", F.inline("families"))
    smaller_groups = F.slice(
        "families.family", 1, F.expr("array_position(families.family, family) - 1")
    )
    probe_side, index_side = _replicate_to_tiles(
        lines.withColumn("smaller", smaller_groups).drop("families"), matching
    )

    pair = (encode_code_points("one.line"), encode_code_points("other.line"))
    budget = F.least("one.budget", "other.budget")
    is_near_duplicate = (
        F.when(~_may_be_near_duplicate(matching), False)
        .when(F.arrays_overlap("one.smaller", "other.indexed_in"), False)
        .when(
            budget == matching.max_edits,
            banded_distance(*pair, matching.max_edits) <= matching.max_edits,
        )
        .otherwise(is_within_distance(*pair, budget))
    )
    same_tile = [
        F.col(f"one.{name}") == F.col(f"other.{name}") for name in ("family", "tile")
    ]
    join_conditions = [
        *same_tile,
        F.col("other.place") < F.col("one.place"),
        is_near_duplicate,
    ]
    matched = probe_side.alias("one").join(
        index_side.alias("other"), join_conditions, "left_semi"
    )
    return workspace.store(matched.select("place").distinct())


def _assign_key_groups(entries: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per line and key group (``family``), with the group's counts of ``members`` and indexed ``lines``.

    Each key joins the group of its line with the most candidate pairs. Variants of a line share most of their many
    segments, so they end up in one group. Grouping is not transitive: all keys in a group belong to a single line.
    """
    keys = entries.groupBy("key").agg(
        F.count("*").alias("members"), F.max("indexed").alias("is_indexed")
    )
    keys = keys.filter(F.col("is_indexed") & (F.col("members") > 1))
    entries = workspace.store(entries.join(keys.select("key", "members"), "key"))
    pair_counts = entries.groupBy("id").agg(F.sum("members").alias("meetings"))
    groups = (
        entries.join(pair_counts, "id")
        .groupBy("key")
        .agg(F.max(F.struct("meetings", "id"))["id"].alias("family"))
    )
    members = workspace.store(
        entries.join(groups, "key")
        .groupBy("family", "id")
        .agg(F.max("indexed").alias("indexed"))
    )
    group_sizes = members.groupBy("family").agg(
        F.count("*").alias("members"), F.count_if("indexed").alias("lines")
    )
    return members.join(group_sizes, "family")


def _replicate_to_tiles(
    members: DataFrame, matching: LineMatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Replicate the probe side (all members) and index side (indexed members) so that each pair shares one ``tile``.

    The probe side is split first, into rows, because a line's search only short-circuits within a single column.
    """
    num_rows = F.least(F.ceil(F.col("members") / matching.crowd), F.lit(_MAX_TILES))
    num_cols = F.least(
        F.ceil(F.col("lines") / (_MAX_TILES * matching.crowd)), F.lit(_MAX_TILES)
    )
    row, column = (F.pmod("check", count) for count in (num_rows, num_cols))
    probe_side = members.withColumn(
        "tile", F.explode(F.sequence(row * num_cols, (row + 1) * num_cols - 1))
    )
    index_side = members.filter("indexed").withColumn(
        "tile", F.explode(F.sequence(column, num_rows * num_cols - 1, num_cols))
    )
    # Tiles are small but CPU-intensive, so set an explicit partition count to stop AQE from coalescing them by size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return probe_side.repartition(
        num_partitions, "family", "tile"
    ), index_side.repartition(num_partitions, "family", "tile")


def _find_skewed_keys(
    entries: DataFrame,
    lines: DataFrame,
    matching: LineMatchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return keys too large for the histogram filter, where probing again is cheaper than comparing all ``lines``."""
    indexed_count = F.count_distinct(F.when(F.col("indexed"), F.col("id")))
    segments = entries.filter(F.col("key") >= 0)
    huge_keys = (
        segments.groupBy("key")
        .agg(F.count("*").alias("members"))
        .filter(_is_huge_key(matching))
    )
    key_stats = entries.join(
        broadcast_if_small(workspace.store(huge_keys)), "key", "left_semi"
    )
    key_stats = key_stats.join(lines.select("id", "budget"), "id").groupBy("key")
    key_stats = key_stats.agg(
        indexed_count.alias("lines"),
        F.sum(F.pow(F.col("budget") + 1, 2) / 2).alias("probes"),
    )
    is_skewed = (F.col("lines") > matching.crowd) & (
        F.col("probes") < F.pow("lines", 2)
    )
    return broadcast_if_small(
        workspace.store(key_stats.filter(is_skewed).select("key", "lines"))
    )


def _split_skewed_keys(
    entries: DataFrame,
    lines: DataFrame,
    tallies: DataFrame,
    skewed_keys: DataFrame,
    matching: LineMatchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Split each skewed key into subkeys by re-indexing its lines with the shared segment removed.

    Removing the segment that two near duplicates align on does not change their edit distance, so lines that share only
    that segment are never compared. Variants of a single line also share the remainder, so their keys are not split.
    """
    members = workspace.store(
        lines.join(entries.join(skewed_keys, "key").select("id"), "id", "left_semi")
    )
    segments = workspace.store(
        _build_index_entries(members, matching)
        .select("id", "key", "start", "width", "indexed")
        .join(skewed_keys, "key")
    )
    remainder_columns = {
        "line": F.overlay("line", F.lit(""), F.col("start") + 1, "width"),
        "length": F.expr("length - width"),
    }
    remainders = segments.join(
        members.select("id", "line", "length", "budget"), "id"
    ).withColumns(remainder_columns)
    remainders = remainders.withColumnsRenamed({"key": "crowd", "width": "cut"})
    columns = F.xxhash64("crowd", "key").alias("key"), "id", "indexed", "crowd"
    passes = (
        _build_index_entries(remainders, matching, i).select(*columns)
        for i in range(_NUM_PASSES)
    )
    subkey_entries = _filter_candidates(
        _materialize_each_pass(map(_filter_shared_keys, passes)),
        tallies,
        matching,
        workspace,
    )
    subkey_sizes = subkey_entries.filter("indexed").groupBy("crowd", "key").count()
    costs = subkey_sizes.groupBy(F.col("crowd").alias("key")).agg(
        F.sum(F.pow("count", 2)).alias("meetings")
    )
    unsplittable_keys = costs.join(skewed_keys, "key").filter(
        F.col("meetings") >= F.pow("lines", 2)
    )
    split_keys = broadcast_if_small(
        workspace.store(
            skewed_keys.join(unsplittable_keys, "key", "left_anti").select("key")
        )
    )
    unsplit = entries.join(split_keys, "key", "left_anti")
    return workspace.store(
        unsplit.unionByName(
            subkey_entries.join(split_keys.toDF("crowd"), "crowd").select(
                *unsplit.columns
            )
        )
    )
