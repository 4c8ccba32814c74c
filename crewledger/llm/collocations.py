"""Mine the top-scoring collocations per language using best-first branch and bound.

Splitting a phrase with count ``a`` gives two parts with counts ``l`` and ``r``. The split scores
``1000 a n / (l r)``, where ``n`` is the total word count, and a phrase takes its minimum split score.
Since ``r >= a``, no extension of a prefix can score above ``1000 n / l``, and this bound is tightest
for the first word. The frontier is therefore a set of first words; the rarest have the highest bounds.

Each round takes the frontier words with the highest bounds and extends them one word at a time,
pruning branches below the minimum count. The lowest score in a language's top-k list then prunes its
frontier, and the search ends when no remaining bound reaches that score. Extension reads only the text
segments containing one of the round's words, and on a large corpus common words are never extended.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from crewledger.llm import phrase_counts
from crewledger.llm.batches import text_or_empty
from crewledger.llm.key_filter import KeyFilter
from crewledger.operators.frames import alias_columns
from crewledger.operators.skew import lookup
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize, materialize_with_cleanup

UNDETERMINED_LANGUAGE = "und"
_SCORE_SCALE = 1000
_FIRST_ROUND_FACTOR = 64
_RANKING_BUCKETS = 256
_RANKED_SCHEMA = (
    "lang string, rank long, phrase string, a long, l long, r long, n long, score long"
)


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    least_count: int = 100,
    most_words: int = 5,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Candidates have two to ``most_words`` words and occur at least ``least_count`` times, including
    overlaps. A candidate that occurs only inside a longer one is dropped. Scores are computed exactly
    and rounded down. If several splits share the minimum score, the first provides ``l`` and ``r``.
    Ranking ties are broken by descending ``a``, then by phrase in UTF-8 order.

    Null text is treated as empty and a null language as ``und``. Rows are not deduplicated and texts
    are never truncated. Languages without candidates produce no rows, and neither does empty input.
    No other column of ``docs`` is read or returned.
    """
    if top < 1 or least_count < 1 or most_words < 2:
        raise ValueError(
            "top and least_count must be positive, and a phrase needs two words"
        )
    language = coalesce(col(lang).cast("string"), lit(UNDETERMINED_LANGUAGE))
    corpus = docs.select(*alias_columns(lang=language, text=text_or_empty(text)))
    return materialize_with_cleanup(
        _CollocationSearch(corpus, top, least_count, most_words).run, "phrases"
    )


def split_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Compute the score of a split, using decimals because the products can overflow 64 bits."""
    a, n, left, right = (count.cast("decimal(19, 0)") for count in (a, n, left, right))
    return call_function("div", a * n * _SCORE_SCALE, left * right)


class _CollocationSearch:
    def __init__(self, corpus: DataFrame, top: int, least_count: int, most_words: int):
        self.corpus = corpus
        self.top = top
        self.most_words = most_words
        self.least_count = least_count
        self.is_frequent = col("f") >= least_count

    def run(self) -> DataFrame:
        word_counts = materialize(
            phrase_counts.count_words(self.corpus).filter(self.is_frequent), "words"
        )
        totals = word_counts.filter("phrase = ''").select("lang", col("f").alias("n"))
        bound = split_score(lit(1), col("n"), col("f"), lit(1))
        frontier = lookup(
            word_counts.filter("phrase != ''"), totals, "lang"
        ).withColumn("bound", bound)
        top_phrases = create_literal_df(
            self.corpus.sparkSession, [], StructType.fromDDL(_RANKED_SCHEMA)
        )

        for lower, upper in self._waves():
            cutoff_scores = top_phrases.filter(col("rank") == self.top).select(
                "lang", "score"
            )
            frontier = lookup(frontier.filter(col("f") >= lower), cutoff_scores, "lang")
            frontier = frontier.filter("score IS NULL OR bound >= score").drop("score")
            frontier = materialize(frontier, "frontier")
            min_count = frontier.agg(F.min("f")).first()[0]
            if min_count is None:
                break
            if min_count < upper:
                seeds = frontier.filter(col("f") < upper)
                top_phrases = materialize_with_cleanup(
                    partial(self._settle, seeds, word_counts, top_phrases), "phrases"
                )
        return top_phrases

    def _waves(self) -> Iterator[tuple[int, int]]:
        """Yield each round's count range. Ranges grow quickly because a round costs two corpus scans."""
        lower = self.least_count
        factor = _FIRST_ROUND_FACTOR
        while True:
            upper = min(self.least_count * factor, 2**63 - 1)
            yield lower, upper
            lower, factor = upper, factor**2

    def _settle(
        self, seeds: DataFrame, word_counts: DataFrame, top_phrases: DataFrame
    ) -> DataFrame:
        candidates = materialize(self._grown(seeds), "grown-phrases")
        if candidates.isEmpty():
            return top_phrases
        return self._ranked(
            self._scored(candidates, word_counts).unionByName(top_phrases.drop("rank"))
        )

    def _grown(self, seeds: DataFrame) -> DataFrame:
        """Return the candidates that start with a seed word and are not subsumed by a longer one."""
        prefixes = phrase_counts.build_phrase_filter(seeds)
        candidates = {}
        segments = materialize(
            phrase_counts.pieces_with(self.corpus, prefixes), "pieces"
        )
        for length in range(1, self.most_words):
            extensions = phrase_counts.count_extensions(segments, prefixes, length)
            prefixes = KeyFilter.of(extensions.filter(self.is_frequent))
            if not prefixes:
                break
            candidates[length + 1] = prefixes

        # If any longer phrase has the same count, so does a one-word extension; only those need checking.
        phrase_words = F.split("phrase", " ")
        is_maximal = ~col("is_attached") | (size(phrase_words) == self.most_words)
        counts = phrase_counts.count_with_neighbours(segments, candidates)
        phrases = counts.filter(self.is_frequent & is_maximal).withColumn(
            "first", phrase_words[0]
        )
        first_words = seeds.select("lang", col("phrase").alias("first"))
        phrases = phrases.join(first_words, ["lang", "first"], "left_semi")
        return phrases.select("lang", "phrase", col("f").alias("a"))

    def _scored(self, phrases: DataFrame, ngram_counts: DataFrame) -> DataFrame:
        """Score phrases from their part counts: the empty phrase first, then both sides of each split."""
        n_words = size(F.split("phrase", " "))

        def split_phrase(split: Column) -> Column:
            take_words = partial(call_function, "substring_index", "phrase", lit(" "))
            return array(take_words(split), take_words(split - n_words))

        def evaluate_split(split: Column) -> Column:
            n, left, right = (
                get("counts", index) for index in (0, 2 * split - 1, 2 * split)
            )
            score = split_score(col("a"), n, left, right)
            return struct(*alias_columns(score=score, cut=split, l=left, r=right, n=n))

        splits = sequence(lit(1), n_words - 1)
        exploded_parts = posexplode(
            array_prepend(flatten(transform(splits, split_phrase)), "")
        )
        join_key = struct("lang", col("part").alias("phrase")).alias("key")
        parts = phrases.select("*", exploded_parts.alias("place", "part")).select(
            "*", join_key
        )
        multiword_filter = phrase_counts.build_phrase_filter(
            parts.filter("contains(part, ' ')").select("key.*")
        )
        if multiword_filter:
            multiword_counts = phrase_counts.count_phrases(
                self.corpus, multiword_filter, range(2, self.most_words)
            )
            ngram_counts = ngram_counts.union(
                materialize(multiword_counts.filter(self.is_frequent), "parts")
            )

        counts = ngram_counts.select(struct("lang", "phrase").alias("key"), "f")
        ordered_counts = sort_array(collect_list(struct("place", "f")))["f"].alias(
            "counts"
        )
        with_counts = (
            lookup(parts, counts, "key").groupBy(*phrases.columns).agg(ordered_counts)
        )
        with_min_split = with_counts.withColumn(
            "weakest", array_min(transform(splits, evaluate_split))
        )
        return with_min_split.select(*phrases.columns, "weakest.*").drop("cut")

    def _ranked(self, scored: DataFrame) -> DataFrame:
        """Rank phrases per language, taking the top-k per hash bucket first to bound the final sort."""
        sort_key = struct(-col("score"), -col("a"), *scored.drop("lang").columns).alias(
            "row"
        )
        bucket = pmod(xxhash64("phrase"), _RANKING_BUCKETS).alias("piece")
        bucket_rank = row_number().over(
            Window.partitionBy("lang", "piece").orderBy("row")
        )
        bucketed = scored.select("lang", bucket, sort_key).withColumn(
            "place", bucket_rank
        )
        by_lang = bucketed.filter(col("place") <= self.top).groupBy("lang")
        top_rows = by_lang.agg(
            F.slice(sort_array(collect_list("row")), 1, self.top).alias("rows")
        )
        ranked = top_rows.select("lang", posexplode("rows")).selectExpr(
            "*", "pos + 1L AS rank"
        )
        return ranked.select("lang", "rank", "col.*").select(
            *StructType.fromDDL(_RANKED_SCHEMA).names
        )
