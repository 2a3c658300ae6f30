"""Groups of spelling variants: words that one inserted, deleted or replaced code point parts.

Of two disjoint chunks of a word, one edit leaves one whole. The same holds
again within the chunk that the edit hits, so three quarters of the word
survive. The shorter word of a pair contributes what is left of it without each
quarter; the longer one its grams at the places where those can reappear, which
an edit shifts by at most one. Words that meet in such a key are compared. The
part left open is a quarter of a word, so the words that share a key stay few
however large the corpus is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.staging import written
from roadlake.session import ship_package

#: Words that a task counts before it passes them on.
COUNTED_WORDS = 200_000


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 7) -> DataFrame:
    """word and n, its occurrences in all texts, for words of at least ``least_length`` code points.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF; A-Z count as
    a-z. A null text has none.
    """
    ship_package(docs.sparkSession)
    # In UTF-8, U+00C0 to U+00FF are the byte C3 and one more, and no other character holds a C3 at its start.
    find = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % least_length).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array(list(seen), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch[0]:
                seen.update(find((value.as_py() or "").encode("utf-8", "replace").lower()))
                if len(seen) >= COUNTED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _without_quarters(word: str, length: str, shift: int) -> str:
    """SQL: hashes of what is left of ``word`` without each quarter of a word of ``length`` code points.

    The quarter cut out is ``shift`` code points longer, for what an edit inserted.
    """
    return f"""transform(sequence(0, 3), k -> xxhash64({length}, k,
        left({word}, cast(floor({length} * k / 4) as int)),
        substr({word}, cast(floor({length} * (k + 1) / 4) as int) + {1 + shift})))"""


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of distinct words that one edit parts: word, near and near_n.

    ``words`` has every word once, with its count n. A pair may appear twice
    where a repeated letter could have been inserted at two places.
    """
    chunks = words.selectExpr("word as short", "n as short_n", f"explode({_without_quarters('word', 'length(word)', 0)}) as key")
    grams = words.selectExpr("word as long", "n as long_n", f"""explode(concat(
        {_without_quarters('word', 'length(word)', 0)}, {_without_quarters('word', '(length(word) - 1)', 1)})) as key""")
    pairs = chunks.join(grams, "key").where("(length(short) < length(long) or short < long) and levenshtein(short, long, 1) = 1")
    return pairs.selectExpr("""inline(array(named_struct('word', short, 'near', long, 'near_n', long_n),
                                           named_struct('word', long, 'near', short, 'near_n', short_n)))""")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the end of its chain of forms. Counts grow along a chain, so none closes."""
    roots = written(forms.selectExpr("word", "form as root", "true as moved"), "spelling-roots")
    while not roots.where("moved").isEmpty():
        # Every round doubles the way that a root is ahead of its word.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the words of ``words`` (word, n) that occur at least ``least_count`` times.

    Returns per word: form, its near word of largest n (of equal ones the first
    in code-point order), if that is at least ``times`` its own n; root, the
    last form that forms lead to, or the word itself; n; n_near, the number of
    its near words; form_n. Rows that repeat a word add up; null words are left out.
    """
    counted = written(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
                      .where(F.col("n") >= least_count), "word-counts")
    near = near_words(counted).groupBy("word").agg(
        F.size(F.collect_set("near")).cast("long").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = F.col("best.less") * -1 >= times * F.col("n")
    found = written(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.near")).alias("form"),
        F.when(likely, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
