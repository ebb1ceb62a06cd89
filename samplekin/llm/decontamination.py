"""Detect benchmark items in training documents, including copies with different numbers, names or units.

Both sides are converted to templates that replace such words with typed placeholders (slots), and
sliding windows over the templates are hash-joined. A span of matching windows counts if it copies
the item verbatim or fills its slots consistently: wherever the item repeats a value, the document
repeats its replacement. Boilerplate shared by many items, such as an instruction, is not evidence of
contamination and generates no candidates. All text processing uses built-in DataFrame functions.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplekin.llm.arrays import let
from samplekin.llm.rows import (
    carry,
    expand_struct,
    alias_columns,
    build_struct,
    restore_columns,
    row_join_key,
    text_or_empty,
)
from samplekin.operators.joins import MAX_BROADCAST_BYTES, with_join_hint, salted_join
from samplekin.session import materialize

# Words treated as number or unit slots, matched case-insensitively.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million"
).split()
UNITS = (
    "mm cm m km meter meters metre metres centimeters kilometer kilometers kilometres inch inches "
    "foot feet ft yard yards mile miles mph kph mg g kg gram grams kilogram kilograms ounce ounces "
    "oz pound pounds lb lbs ton tons ml liter liters litre litres cup cups gallon gallons second "
    "seconds minute minutes hour hours day days week weeks month months year years cent cents dollar "
    "dollars euro euros yen percent degree degrees"
).split()

# Each window hash takes eight bytes. Above this limit, a shuffle hash join replaces the broadcast.
MAX_BROADCAST_WINDOWS = 4_000_000

_TOKEN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains an item. All lengths are in words.

    A span must cover ``min_words`` or ``min_share`` of the item, which is sufficient for a verbatim
    match. With different slot values, it must also cover ``min_template_share`` of the item
    and fill ``min_consistency`` of the slots consistently. A window with fewer than
    ``min_literals`` literal words is too generic as a template and only matches verbatim; items
    shorter than ``min_literals`` are ignored.

    Words in a window shared by more than ``max_holders`` items are boilerplate, and the length and
    share thresholds must also be met without them. An item that is all boilerplate must match in full.
    """

    window: int = 8
    min_literals: int = 4
    min_words: int = 13
    min_share: float = 0.8
    min_template_share: float = 0.5
    min_consistency: float = 0.75
    max_holders: int = 10


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the best match's ``item_id, coverage, reparameterised`` to ``docs``.

    Case, punctuation and line breaks are ignored, and texts are not truncated. Coverage ties prefer verbatim
    matches, then the smallest id. Null and empty texts on either side match nothing, and an empty
    benchmark flags nothing. Results depend only on a row's text, so null and duplicate ids are allowed.
    """
    ranking = F.struct(-F.col("coverage"), "reparameterised", "item_id")
    best_match = F.min_by(F.struct("item_id", "coverage", "reparameterised"), ranking)
    matches_by_doc = find_matches(docs, benchmark, rules).groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    )
    match_summary = materialize(
        matches_by_doc.agg(F.sum("n_items").alias("n_items"), best_match.alias("best"))
    )
    return restore_columns(
        carry(docs, key=row_join_key()).join(
            with_join_hint(match_summary), "key", "left"
        ),
        contaminated=F.col("n_items").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        item_id=F.col("best.item_id"),
        coverage=F.coalesce("best.coverage", F.lit(0.0)),
        reparameterised=F.coalesce("best.reparameterised", F.lit(False)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    keys = find_matches(docs, benchmark, rules).select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    return restore_columns(
        carry(docs, key=row_join_key()).join(
            with_join_hint(materialize(keys)), "key", "left_anti"
        )
    )


def find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id, text_hash, item_id, n_items, coverage, reparameterised`` per document-item match.

    Items are deduplicated by text: ``item_id`` is the smallest id among the ``n_items`` that share it.
    """
    index = materialize(
        _add_window_stats(materialize(_benchmark_windows(benchmark, rules)), rules)
    )
    index_stats = (
        F.count("*"),
        F.expr("coalesce(sum(octet_length(string(struct(*)))), 0)"),
        F.collect_set("width"),
    )
    n_windows, n_bytes, widths = index.agg(*index_stats).first()

    def join_index(df: DataFrame, entries: DataFrame, join_key: str) -> DataFrame:
        if n_bytes <= MAX_BROADCAST_BYTES:
            return df.join(F.broadcast(entries), join_key)
        return salted_join(df, entries, [join_key], spread_by="key")

    join_strategy = (
        "broadcast" if n_windows <= MAX_BROADCAST_WINDOWS else "shuffle_hash"
    )
    hashes = index.select("hash").distinct().hint(join_strategy)
    views = _build_template_views(
        _build_templates(docs.select(row_join_key().alias("key"), "text")),
        _positions_near_multiword_slots(rules),
    )
    windows = _windows(
        views.withColumn("width", _explode_literals(widths or [rules.window])), rules
    )
    start, end = (
        F.get("places", F.col("pos") + offset) for offset in (0, F.col("width") - 1)
    )
    window_columns = alias_columns(
        start=F.coalesce(start, "pos"),
        is_folded=start.isNotNull(),
        fillers=_slice_window("words"),
    )
    # Drop collapsed windows that skip no words, since they duplicate windows of the original view.
    doc_windows = windows.filter(
        start.isNull() | (end - start >= F.col("width"))
    ).select("key", "hash", *window_columns)
    hits = materialize(doc_windows.join(hashes, "hash"))

    candidates = join_index(
        hits, index.filter("is_anchor").select("hash", "item"), "hash"
    ).select("key", "item")
    candidate_windows = join_index(candidates.distinct(), index, "item")
    return _score_matches(
        _aligned_words(
            candidate_windows.join(hits.hint("merge"), ["key", "hash"]), rules
        ),
        rules,
    )


def _benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build each item's windows with and without name slots, as names are undetectable in single-case copies."""
    key = build_struct(
        item_id=F.min("item_id").cast("long"),
        n_items=F.count("*"),
        text_hash=F.xxhash64("text"),
    )
    items = _build_templates(
        benchmark.select("item_id", "text")
        .distinct()
        .groupBy("text")
        .agg(key.alias("key"))
    )
    slots_without_names = F.transform(
        "slots", lambda slot: F.when(slot != "<name>", slot)
    )
    items = _build_template_views(
        items.withColumn("length", F.size("words")), _all_positions(F.col("words"))
    ).select(
        "key",
        "words",
        "length",
        F.explode(F.array("slots", slots_without_names)).alias("slots"),
        F.coalesce("places", F.transform("words", lambda _, i: i)).alias("places"),
        # An item shorter than the window size becomes a single window of its own length.
        F.least(F.size("words"), F.lit(rules.window)).alias("width"),
    )
    windows = _windows(items.filter(F.col("width") >= rules.min_literals), rules)
    window_columns = alias_columns(
        item=F.col("key"),
        places=_slice_window("places"),
        slots=_slice_window("slots"),
        values=_slice_window("words"),
    )
    return windows.select("hash", "width", "length", *window_columns).distinct()


def _add_window_stats(windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Add ``is_anchor``, plus ``own_length`` and ``own_places``, which exclude boilerplate.

    Only anchors generate candidates. They are the windows shared by few items or, failing that, the item's rarest.
    """
    item_counts = windows.groupBy("hash").agg(F.count_distinct("item").alias("holders"))
    with_stats = salted_join(windows, item_counts, ["hash"], spread_by="item")
    by_item = Window.partitionBy("item")
    is_common = F.col("holders") > rules.max_holders
    common_positions = F.array_distinct(
        F.flatten(F.collect_set(F.when(is_common, F.col("places"))).over(by_item))
    )
    is_anchor = ~is_common | (F.col("holders") == F.min("holders").over(by_item))
    with_stats = with_stats.withColumns(
        {"common": common_positions, "is_anchor": is_anchor}
    )
    non_boilerplate = alias_columns(
        own_length=F.col("length") - F.size("common"),
        own_places=F.array_except("places", "common"),
    )
    return with_stats.select(*windows.columns, "is_anchor", *non_boilerplate)


def _build_templates(texts: DataFrame) -> DataFrame:
    """Tokenize each text into lowercase ``words`` and their placeholder types, ``slots`` (null for literals).

    ``run_ons`` holds the positions of all but the last word in each run of capitalised words or numbers.
    """

    def is_capitalised(token: Column) -> Column:
        return token.rlike(r"^\p{Lu}")

    def to_template(tokens: Column) -> Column:
        def get_slot_type(word: Column, i: Column) -> Column:
            token = F.get(tokens, i)
            # A word between two capitalised words is treated as part of a title, not a name.
            in_title = is_capitalised(F.get(tokens, i - 1)) & is_capitalised(
                F.get(tokens, i + 1)
            )
            is_name = (
                (token != word)
                & token.rlike(r"^\p{Lu}\p{Ll}")
                & ~F.coalesce(in_title, F.lit(False))
            )
            lexicon_type = F.when(word.isin(NUMBER_WORDS), "<number>").otherwise(
                "<unit>"
            )
            in_lexicon = word.isin(NUMBER_WORDS + UNITS)
            return (
                F.when(word < "a", "<number>")
                .when(in_lexicon, lexicon_type)
                .when(is_name, "<name>")
            )

        def mark_multiword_slots(words: Column, slots: Column) -> Column:
            def has_continuation(i: Column) -> Column:
                in_number = F.get(slots, i).eqNullSafe("<number>") & (
                    F.get(slots, i + 1) == "<number>"
                )
                in_name = (F.get(tokens, i) != F.get(words, i)) & is_capitalised(
                    F.get(tokens, i + 1)
                )
                return in_number | in_name

            return build_struct(
                words=words,
                slots=slots,
                run_ons=F.filter(_all_positions(words), has_continuation),
            )

        lowercased = F.transform(tokens, lambda token: F.lower(token))
        return let(
            lowercased,
            lambda words: let(
                F.transform(words, get_slot_type), partial(mark_multiword_slots, words)
            ),
        )

    raw_tokens = F.regexp_extract_all(
        F.replace(text_or_empty(), F.lit("ß"), F.lit("ss")), F.lit(_TOKEN), 0
    )
    return expand_struct(texts, let(raw_tokens, to_template)).drop("text")


def _build_template_views(templates: DataFrame, places: Column) -> DataFrame:
    """Return each template's original view and a collapsed one, where "Mary Jane" fills one slot like "Tom".

    The collapsed view keeps the words at ``places`` (ascending) that are not in ``run_ons``, and their positions.
    """
    original = build_struct(
        words=F.col("words"),
        slots=F.col("slots"),
        places=F.lit(None).cast("array<int>"),
    )

    def build_collapsed_view(positions: Column) -> Column:
        words, slots = (
            F.transform(positions, lambda pos: F.get(array_col, pos))
            for array_col in ("words", "slots")
        )
        return build_struct(words=words, slots=slots, places=positions)

    both_views = F.array(
        original, let(F.array_except(places, "run_ons"), build_collapsed_view)
    )
    views = F.when(F.size("run_ons") > 0, both_views).otherwise(F.array(original))
    return templates.select(
        *templates.drop("words", "slots", "run_ons").columns, F.inline_outer(views)
    )


def _all_positions(words: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)))


def _positions_near_multiword_slots(rules: MatchRules) -> Column:
    """Return the positions within one window of a multi-word slot. Collapsing does not affect other windows."""

    def get_nearby_positions(pos: Column) -> Column:
        last = F.least(pos + rules.window, F.size("words")) - 1
        return F.sequence(F.greatest(pos - rules.window + 1, F.lit(0)), last)

    return F.flatten(F.transform("run_ons", get_nearby_positions))


def _windows(templates: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one row per sliding window of ``width`` words, with its ``pos`` and its join key, ``hash``."""
    last_start = F.size("words") - F.col("width")
    windows = templates.withColumn(
        "pos", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    words = _window_parts("words", rules)
    slots = _window_parts("slots", rules)
    n_literals = F.col("width") - reduce(
        operator.add, (slot.isNotNull().cast("int") for slot in slots)
    )
    template_hash = F.xxhash64(*map(F.coalesce, slots, words))
    return windows.withColumn(
        "hash",
        F.when(n_literals >= rules.min_literals, template_hash).otherwise(
            F.xxhash64(*words)
        ),
    )


def _window_parts(array_col: str, rules: MatchRules) -> list[Column]:
    return [
        F.when(F.col("width") > k, F.get(array_col, F.col("pos") + k))
        for k in range(rules.window)
    ]


def _slice_window(array_col: str) -> Column:
    return F.slice(array_col, F.col("pos") + 1, "width")


def _explode_literals(values: Sequence[int]) -> Column:
    return F.lit(values[0]) if len(values) == 1 else F.explode(F.lit(sorted(values)))


def _aligned_words(hits: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one row per matched word. ``stretch`` identifies its span: one item occurrence, allowing for edits."""
    by_shift = Window.partitionBy("key", "item").orderBy("shift", "places")
    is_new_span = F.col("shift") - F.lag("shift").over(by_shift) > rules.window
    spans = hits.withColumn("shift", F.col("start") - F.col("places")[0]).withColumn(
        "is_apart", is_new_span
    )
    spans = spans.withColumn("stretch", F.count_if("is_apart").over(by_shift))
    exploded_words = F.posexplode(
        F.arrays_zip("places", "slots", "values", "fillers")
    ).alias("offset", "word")
    return spans.select("*", exploded_words).select(
        "key",
        "item",
        "length",
        "own_length",
        "stretch",
        *alias_columns(
            place=F.col("word.places"),
            is_own=F.array_contains("own_places", F.col("word.places")),
            # An uncollapsed window that ends in a slot may contain only the start of a longer name.
            is_doubtful=(F.col("offset") == F.col("width") - 1) & ~F.col("is_folded"),
            verbatim=F.col("values") == F.col("fillers"),
            slot=F.col("word.slots"),
            value=F.col("word.values"),
            filler=F.col("word.fillers"),
        ),
    )


def _score_matches(words: DataFrame, rules: MatchRules) -> DataFrame:
    span_keys = ["key", "item", "length", "own_length", "stretch"]
    filler = F.min(F.struct("is_doubtful", "filler")).filler
    positions = words.groupBy(*span_keys, "place", "is_own", "value").agg(
        *alias_columns(slot=F.max("slot"), filler=filler, verbatim=F.max("verbatim"))
    )
    by_slot_value = Window.partitionBy(*span_keys, "slot", "value")
    positions = positions.withColumn(
        "consistent",
        F.min("filler").over(by_slot_value) == F.max("filler").over(by_slot_value),
    )
    spans = positions.groupBy(*span_keys).agg(
        *alias_columns(
            covered=F.count("*"),
            copied=F.count_if("verbatim"),
            own_covered=F.count_if("is_own"),
            own_copied=F.count_if(F.col("is_own") & F.col("verbatim")),
            slots=F.count("slot"),
            consistent=F.count_if(F.col("slot").isNotNull() & F.col("consistent")),
            reparameterised=F.max(F.col("filler") != F.col("value")),
        )
    )

    def has_min_coverage(count_col: str, share: float) -> Column:
        def meets_threshold(words: str, length: Column) -> Column:
            min_required = F.least(F.lit(rules.min_words), rules.min_share * length)
            return F.col(words) >= F.greatest(min_required, share * length)

        is_match = meets_threshold(count_col, F.col("length")) & meets_threshold(
            f"own_{count_col}", F.col("own_length")
        )
        return F.when(F.col("own_length") > 0, is_match).otherwise(
            F.col(count_col) == F.col("length")
        )

    is_consistent = F.col("consistent") >= rules.min_consistency * F.col("slots")
    return (
        spans.filter(
            has_min_coverage("copied", 0)
            | has_min_coverage("covered", rules.min_template_share) & is_consistent
        )
        .groupBy("key", "item")
        .agg(
            F.max(F.col("covered") / F.col("length")).alias("coverage"),
            F.min("reparameterised").alias("reparameterised"),
        )
        .select("key.*", "item.item_id", "item.n_items", "coverage", "reparameterised")
    )
