"""Line-first cleaning: drop the lines that fail a rule, then the documents that lose too much text.

Every line is judged by itself.  It fails as navigation (many short items
between separators), as boilerplate (symbols in place of words, or shouting),
or for its punctuation (a long line without one sentence end).  What is left is
the cleaned text.  A document is rejected when more than a set share of its
characters went with the failed lines, when it has too few words, or when
repeated passages make up too much of it.

Everything is a column expression over one row, so nothing is shuffled and a
hot source or a very long text costs no more than its own length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules."""

    nav_separators: int = 3
    symbols_per_word: float = 0.3
    shouted_letters: int = 12
    unpunctuated_words: int = 12
    max_lost_share: float = 0.3
    min_words: int = 20
    window: int = 8
    max_repeat_share: float = 0.3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words between white space, in order."""
    for other in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.filter(F.split(text, " "), lambda w: w != "")


def line_passes(line: Column, rules: LineRules = LineRules()) -> Column:
    """Whether a line holds text worth keeping; blank lines pass."""

    def count(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern))

    navigation = line.rlike(rf"(?:[|»›•·][ \t]+[^|»›•·]*){{{rules.nav_separators}}}")
    symbols = count(SYMBOLS) > rules.symbols_per_word * count(r"\S+")
    capitals = count(r"\p{Lu}")
    shouting = (capitals >= rules.shouted_letters) & (capitals > count(r"\p{Ll}"))
    unpunctuated = ~line.rlike(r"[.!?…。！？:;]") & line.rlike(rf"^\s*+(?:\S++\s++){{{rules.unpunctuated_words}}}")
    # most lines show neither a symbol nor two capitals in a row, and need no count
    suspicious = line.rlike(r"[|»›•·#*$%&<>]|\p{Lu}\p{Lu}")
    return ~(unpunctuated | (suspicious & (navigation | symbols | shouting)))


def _run_hashes(words: Column, window: int) -> Column:
    """A hash of each run of ``window`` words; runs double in length until they reach it."""
    return F.slice(_longer_runs(words, 1, window), F.lit(1), F.size(words) - window + 1)


def _longer_runs(runs: Column, length: int, window: int) -> Column:
    if length == window:
        return runs
    step = min(length, window - length)
    pairs = F.transform(runs, lambda x, i: F.xxhash64(x, F.get(runs, i + step)))
    return _let(pairs, lambda r: _longer_runs(r, length + step, window))


def repeated_words(words: Column, window: int = 8) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more, the first one included."""

    def covered(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(runs: Column) -> Column:
            def same(x: Column, j: Column) -> Column:
                return (F.get(runs, j - 1)["h"] == x["h"]) | (F.get(runs, j + 1)["h"] == x["h"])

            twice = F.filter(runs, lambda x, j: F.coalesce(same(x, j), (F.get(runs, j + 1)["h"] == x["h"]), F.lit(False)))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda s, j: F.least(F.lit(window), F.coalesce(F.get(at, j + 1) - s, F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return _let(_let(order, starts), total)

    def count(w: Column) -> Column:
        return F.when(F.size(w) <= window, F.lit(0)).otherwise(
            _let(_run_hashes(w, window), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                 .otherwise(covered(h))))

    return _let(words, count).cast("long")


def measure_text(text: Column, rules: LineRules = LineRules()) -> dict[str, Column]:
    """Whole-text counts by name; ``text`` must not be null."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = _let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w, rules.window).alias("n_repeat_words"), F.length(text).alias("size")))
    return {
        "_counts": measured,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """Add ``clean_text``, ``lost_share``, the text's counts, ``base_failed`` and ``kept`` to every row.

    A null text has no words: its cleaned text is null and it is rejected.  An
    empty text is rejected too.  Input columns named like an added one are
    replaced; all others stay as they are.
    """
    added = ["clean_text", "lost_share", "n_words", "n_repeat_words", "word_chars", "n_symbols", "n_dup_lines",
             "base_failed", "kept"]
    counts = "_" + max(docs.columns, key=len)  # a name that no input column has
    source = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    good = F.array_join(F.filter(F.split(source, "\n"), lambda x: line_passes(x, rules)), "\n")
    found = measure_text(source, rules)
    measured = docs.select(*kept, found.pop("_counts").alias(counts), *[c.alias(n) for n, c in found.items()],
                           F.when(F.col(f"`{text}`").isNotNull(), good).alias("clean_text"))
    n, repeated, size = (F.col(f"`{counts}`.{c}") for c in ("n_words", "n_repeat_words", "size"))
    return (
        measured
        .withColumns({"n_words": n, "n_repeat_words": repeated,
                      "word_chars": F.col(f"`{counts}`.word_chars"),
                      "lost_share": F.when(size > 0, 1 - F.length("clean_text") / size)
                      .otherwise(0.0),
                      "base_failed": (n < rules.min_words) | (100 * repeated > 100 * rules.max_repeat_share * n)})
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share))
        .drop(counts)
    )
