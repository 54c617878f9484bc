"""Detect benchmark text in training documents with a prefix-filtered set join (Xiao, Wang, Lin and Yu, 2008).

Each window of a benchmark item is a set of shingles. A document must have all of them to contain the window, so the
prefix filter only needs the shingle that is rarest in the corpus. Documents are joined on that shingle, and its
position determines where the window would start. Candidates that extend past the document bounds are dropped, and
the rest are verified word by word.

Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.documents import document_key, join_lookup
from chatterlake.sources.scratch import materialize, materialize_from

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

BROADCAST_BYTES = 64 << 20
"""Maximum in-memory size for broadcasting the benchmark windows. Above this, shuffle joins are used."""

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per contaminated ``document``, with its sorted ``hit_positions`` and matching ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter; items
    without words have no windows. A document word is a hit if it falls within any occurrence of a window. Items
    sharing an id count as one. Items with a null id produce hits but are omitted from ``item_ids``.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    return materialize_from(
        lambda: _containment_join(
            docs, materialize(_windows(benchmark, window_words)), broadcast_bytes
        )
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add ``n_words``, ``hit_positions``, ``item_ids`` and ``contaminated``; see :func:`find_contamination`.

    Clean documents get empty lists. Null text has no words and counts as clean.
    """
    with_counts = docs.withColumn("n_words", F.size(_words("text")).cast("bigint"))
    joined, match_col = join_lookup(
        with_counts, document_key(), find_contamination(docs, benchmark, **options)
    )
    array_cols = {
        name: F.expr(f"coalesce({match_col}.{name}, array())")
        for name in ("hit_positions", "item_ids")
    }
    return joined.withColumns(
        {**array_cols, "contaminated": F.col(match_col).isNotNull()}
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows that contain a benchmark window, leaving the rest unchanged; see :func:`find_contamination`."""
    return join_lookup(
        docs,
        document_key(),
        find_contamination(docs, benchmark, **options).select("document"),
        "left_anti",
    )[0]


def _containment_join(
    docs: DataFrame, windows: DataFrame, broadcast_bytes: int
) -> DataFrame:
    estimated_bytes, shingle_sizes = windows.selectExpr(
        "sum(octet_length(array_join(window, '')) + 16 * size(window) + 96)",
        f"sort_array(collect_set(least(size(window), {SHINGLE_WORDS})))",
    ).first()
    can_broadcast = (estimated_bytes or 0) <= broadcast_bytes
    with_join_hint = F.broadcast if can_broadcast else lambda df: df.hint("merge")

    tokenized = docs.select(
        document_key().alias("document"), _words("text").alias("words")
    )
    doc_shingles = _explode_shingles(
        tokenized.withColumn("n_words", F.size("words")),
        shingle_sizes or [SHINGLE_WORDS],
    )
    window_shingles = _shingle_windows(windows)
    frequencies = (
        doc_shingles.join(
            with_join_hint(window_shingles.select("shingle")), "shingle", "left_semi"
        )
        .groupBy("shingle")
        .count()
    )
    prefixes = materialize(
        _select_rarest_shingles(window_shingles, materialize(frequencies))
    )

    candidates = (
        doc_shingles.join(with_join_hint(prefixes), "shingle")
        .withColumn("start", F.expr("position - offset"))
        .filter("start >= 0 AND start + size(window) <= n_words")
    )
    if not can_broadcast:
        # Group candidates by document and join them back, to avoid shuffling the full text with every shingle.
        doc_candidates = candidates.groupBy("document").agg(
            F.expr("collect_set(struct(start, window)) AS listed")
        )
        candidates = tokenized.join(materialize(doc_candidates), "document").selectExpr(
            "document", "words", "inline(listed)"
        )
    positions_expr = "transform(found, one -> flatten(transform(one.starts, at -> sequence(at, at + one.length - 1))))"
    return (
        candidates.filter("slice(words, greatest(start, 0) + 1, size(window)) = window")
        .groupBy("document", "window")
        .agg(F.expr("collect_set(start) AS starts"))
        .join(with_join_hint(windows), "window")
        .groupBy("document")
        .agg(
            F.expr("collect_set(struct(starts, size(window) AS length)) AS found"),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        .selectExpr(
            "document",
            f"sort_array(array_distinct(flatten({positions_expr}))) AS hit_positions",
            "item_ids",
        )
    )


def _words(text_col: str) -> Column:
    """Split text into words. Translating separators to spaces avoids a regex that would cost more than the join."""
    from_chars = string.ascii_uppercase + _SEPARATORS
    to_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return F.array_remove(
        F.split(
            F.translate(F.coalesce(text_col, F.lit("")), from_chars, to_chars), " "
        ),
        "",
    )


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the benchmark's distinct ``(window, item_id)`` pairs."""
    return (
        benchmark.select("item_id", _words("text").alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS first",
        )
        .selectExpr(f"slice(words, first, {window_words}) AS window", "item_id")
        .distinct()
    )


def _explode_shingles(tokenized: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one hashed ``shingle`` per ``width`` and ``position``."""
    hash_args = {
        size: ", ".join(f"get(words, position + {i})" for i in range(size))
        for size in sizes
    }
    when_clauses = " ".join(
        f"WHEN {size} THEN xxhash64({args})" for size, args in hash_args.items()
    )
    # posexplode_outer stops Spark from tokenizing each text a second time just to check for an empty array.
    return (
        tokenized.selectExpr("*", "posexplode_outer(words) AS (position, word)")
        .withColumn("width", F.explode(F.lit(list(sizes))))
        .filter("position + width <= size(words)")
        .withColumn("shingle", F.expr(f"CASE width {when_clauses} ELSE 0 END"))
    )


def _shingle_windows(windows: DataFrame) -> DataFrame:
    """Return each ``shingle`` and ``offset`` per distinct ``window``. A window shorter than a shingle counts as one."""
    shingles = _explode_shingles(
        windows.selectExpr("window AS words").distinct(), range(1, SHINGLE_WORDS + 1)
    )
    widest = shingles.filter(f"width = least(size(words), {SHINGLE_WORDS})")
    return widest.selectExpr("words AS window", "shingle", "position AS offset")


def _select_rarest_shingles(
    window_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle. Windows with a shingle found in no document cannot match and are dropped."""
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("window")
        .agg(
            F.expr(
                "min(struct(coalesce(count, 0) AS frequency, shingle, offset)) AS rarest"
            )
        )
        .filter("rarest.frequency > 0")
        .select("window", "rarest.shingle", "rarest.offset")
    )
