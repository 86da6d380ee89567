"""Test the suffix tree against a pure-Python reference implementation of counting, pruning and scoring."""

import math
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest

from lendlake.llm import shards, suffix_tree
from lendlake.sources.parallelism import get_size_on_disk
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    collect_records,
    split_words,
)
from tests.support import collect_sorted_rows

GROWTH_CONFIG = suffix_tree.TreeConfig(min_count=5)
END, ESCAPE = "<end>", "<escape>"


def tokenize(text):
    return [*split_words(lower_ascii(text)), END]


def generate_second_order_text(rng):
    """Generate text where the word after "x" usually repeats the one before it, so prediction needs a two-token context."""
    words = []
    for _ in range(rng.randint(0, 30)):
        word = rng.choice(["a", "B", "É", f"rare{rng.randrange(400)}"])
        words += (
            [word, "x", word if rng.random() < 0.9 else "a"]
            if rng.random() < 0.5
            else [word]
        )
    return " ".join(words)


class ReferenceModel:
    def __init__(self, texts):
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.mass = self.words.total() + 0.1 * (len(self.words) + 1)
        min_count = GROWTH_CONFIG.min_count
        self.root = {
            word: self.unigram(word)
            for word, count in self.words.items()
            if count >= min_count or word == END
        }
        self.root[ESCAPE] = 1 - sum(self.root.values())
        next_symbol_counts = defaultdict(Counter)
        for text in texts:
            for history, symbol, _ in self.steps(text):
                for depth in range(1, len(history) + 1):
                    next_symbol_counts[history[-depth:]][symbol] += 1
        self.following = {
            context: counts
            for context, counts in next_symbol_counts.items()
            if counts.total() >= min_count
        }
        self.surplus = defaultdict(float)
        for context in sorted(self.following, key=len, reverse=True):
            for symbol, count in self.following[context].items():
                ratio = self.probability(
                    context, symbol, left_out=1
                ) / self.probability(context[1:], symbol)
                self.surplus[context] += count * (
                    math.log2(ratio) - GROWTH_CONFIG.min_divergence
                )
            self.surplus[context[1:]] += max(self.surplus[context], 0)

    def unigram(self, word):
        return (self.words[word] + 0.1) / self.mass

    def steps(self, text):
        history = (END,)
        for token in tokenize(text):
            symbol = token if token in self.root else ESCAPE
            yield history, symbol, token
            history = (*history, symbol)[-GROWTH_CONFIG.max_depth :]

    def probability(self, context, symbol, left_out=0):
        if not context:
            return self.root[symbol]
        counts = self.following[context]
        discounted_prob = max(counts[symbol] - left_out - GROWTH_CONFIG.discount, 0) / (
            counts.total() - left_out
        )
        return discounted_prob + GROWTH_CONFIG.discount * len(
            counts
        ) / counts.total() * self.probability(context[1:], symbol)

    def score(self, text):
        log_prob = 0
        for history, symbol, token in self.steps(text):
            depth = 0
            while depth < len(history) and self.surplus[history[-depth - 1 :]] > 0:
                depth += 1
            context = history[len(history) - depth :]
            log_prob += math.log10(
                self.probability(context, symbol)
                * self.unigram(token)
                / self.root[symbol]
            )
        return log_prob


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [None, "", *(generate_second_order_text(rng) for _ in range(300))]


@pytest.fixture(
    scope="module", params=[1_000_000, 100], ids=["one shard", "many shards"]
)
def model(request, spark, training):
    return suffix_tree.fit(
        make_documents_df(spark, enumerate(training)),
        GROWTH_CONFIG,
        tokens_per_shard=request.param,
    )


def test_scores_match_reference_model_on_edge_case_rows(spark, training, model):
    rng = random.Random(2)
    reference = ReferenceModel(training)
    texts = {doc_id: generate_second_order_text(rng) for doc_id in (None, *range(20))}
    texts |= {20: None, 21: "", 22: "never\tseen é", 23: "a x A rare7 " * 20_000}
    scored_rows = collect_records(
        suffix_tree.score(
            make_documents_df(spark, [*texts.items(), (1, texts[1])]), model
        )
    )
    assert (
        len(scored_rows) == len(texts) + 1
        and model.train_tokens == reference.words.total()
    )
    for row in scored_rows:
        tokens = tokenize(text := texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in reference.words for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10(reference.unigram(token)) for token in tokens), rel=1e-9
        )
        assert row["score"] == pytest.approx(reference.score(text), rel=1e-9)


def test_pruned_tree_outperforms_unigram_baseline_on_held_out_text(spark, model):
    retained_count, candidate_count = (
        model.contexts().selectExpr("count_if(retained)", "count(*)").first()
    )
    assert 10 < retained_count < candidate_count
    rng = random.Random(3)
    scores_df = suffix_tree.score(
        make_documents_df(
            spark, [(doc_id, generate_second_order_text(rng)) for doc_id in range(50)]
        ),
        model,
    )
    base_score, score = scores_df.groupBy().sum("base_score", "score").first()
    assert score > 0.92 * base_score


def test_learns_words_and_contexts_with_low_relative_frequency(spark):
    phrases = [f"first{index} x last{index}" for index in range(30)]
    tree = suffix_tree.fit(
        make_documents_df(spark, enumerate([*phrases * 20, "filler " * 300_000]))
    )
    scores_df = suffix_tree.score(
        make_documents_df(spark, enumerate(["first1 x last1", "first1 x last2"])), tree
    )
    (_, seen_score), (_, unseen_score) = collect_sorted_rows(
        scores_df, "doc_id", "score"
    )
    assert seen_score > unseen_score + 2


def test_scoring_many_partitions_keeps_intermediates_smaller_than_tokenized_corpus(
    spark, training, model
):
    rng = random.Random(4)
    reference = ReferenceModel(training)
    sizes = []
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    texts = [
        " ".join(generate_second_order_text(rng) for _ in range(10))
        for _ in range(20 * num_partitions)
    ]

    def save_and_record_size(*args):
        saved_df = shards.saved(*args)
        sizes.append(get_size_on_disk(saved_df))
        return saved_df

    with mock.patch.object(suffix_tree, "saved", save_and_record_size):
        scores_df = suffix_tree.score(
            make_documents_df(spark, enumerate(texts)).repartition(num_partitions),
            model,
        )
    expected = [
        (doc_id, pytest.approx(reference.score(text), rel=1e-9))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(scores_df, "doc_id", "score") == expected
    assert max(sizes[1:]) < sizes[0]


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = suffix_tree.fit(empty_df)
    assert suffix_tree.score(empty_df, empty_model).count() == 0
    assert collect_sorted_rows(
        suffix_tree.score(make_documents_df(spark, [(1, "a b")]), empty_model)
    ) == [(1, 3, 0, 0.0, 0.0, 0.0)]
