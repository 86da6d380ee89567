"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996) for scoring the likelihood of a text.

Tokens are ASCII-lowercased words, plus one end token per text. The tree's alphabet consists of the tokens seen at least
``min_count`` times and one escape symbol for all others. A state is a context of up to ``max_depth`` symbols. It is
retained if its next-symbol distribution diverges enough from that of its parent, the context without its oldest symbol.
Distributions are smoothed by absolute discounting towards the parent's. A token is scored in the longest retained state
that is a suffix of its history; words mapped to the escape symbol split its probability by their vocabulary counts.

The alphabet, states and transitions grow with the corpus, so they stay distributed across as many shards as needed.
Traversing the tree takes one join per depth: a frequent transition at one depth becomes a state at the next. State ids
are assigned per depth, and a transition's key is ``state * alphabet size + symbol``. A token without a state at one
depth has none at the next, so it is dropped from later joins.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm import shards
from lendlake.llm.frames import Workspace, select_id_and_text, stored
from lendlake.llm.shards import Arrays, ShardLayout, saved, lookup_values
from lendlake.llm.text import Words, chunks, counts_to_offsets

_END_TOKEN = -1
_END, _ESCAPE = 1, 2
_ROOT = 0
_TOKENS_PER_BLOCK = 700_000
# A join keeps three copies of its blocks on disk, so a large corpus is scored in up to this many passes.
_MAX_PASSES = 3


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for building and smoothing the tree."""

    max_depth: int = 3
    # Minimum occurrences for a token to become a symbol or a context a candidate state, regardless of corpus size.
    min_count: int = 20
    # The Kullback-Leibler divergence from its parent, in bits, that a context must exceed.
    min_divergence: float = 0.02
    discount: float = 0.75
    # Additive smoothing applied to every token, and to one extra token that represents all unknown words.
    pseudo_count: float = 0.1


@dataclass(frozen=True)
class Level:
    """The ``count`` of each token, or of each transition at one depth. Frequent ones become the next depth's states."""

    table: DataFrame
    layout: ShardLayout
    # Id offsets: the last id assigned before each shard, followed by the last id overall.
    numbered: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model."""

    growth: TreeConfig
    vocabulary: Level
    levels: list[Level]
    train_tokens: int
    mass: float
    escape_probability: float

    def contexts(self) -> DataFrame:
        """Return the ``depth``, ``state`` id and ``retained`` flag of the root and of every candidate state."""

        def extract_states(_: int, shard: Arrays) -> dict:
            return {
                "state": shard["state"],
                "parent": shard["parent"],
                "passes": shard["passes"] > 0,
            }

        root_df = self.vocabulary.table.sparkSession.range(1)
        depth_dfs = [
            root_df.select(F.lit(0), F.lit(_ROOT), F.lit(True)).toDF(
                "depth", "state", "retained"
            )
        ]
        for level in self.levels:
            states_df = shards.pieces_to_rows(
                level.table, extract_states, "state long, parent long, passes boolean"
            )
            states_df = states_df.join(
                depth_dfs[-1].withColumnRenamed("state", "parent"), "parent"
            )
            states_df = states_df.select(
                F.col("depth") + 1, "state", F.col("retained") & F.col("passes")
            )
            depth_dfs.append(states_df.toDF("depth", "state", "retained"))
        return reduce(DataFrame.unionByName, depth_dfs)


def fit(
    docs: DataFrame,
    config: TreeConfig = TreeConfig(),
    tokens_per_shard: int = 2_500_000,
) -> SuffixTree:
    """Fit a tree on the full ``text`` of every row. Nulls are treated as empty, and rows are not deduplicated.

    Empty input gives a model with only the unknown word, at probability 1. ``tokens_per_shard`` never affects results.
    """
    with Workspace() as workspace, Workspace() as block_workspace:
        blocks = saved(
            shards.build_blocks(
                select_id_and_text(docs.withColumn("doc_id", F.lit(0))),
                _tokenize_blocks,
            ),
            block_workspace.store,
        )
        block_sizes = shards.pieces_to_rows(
            blocks, lambda _, block: {"size": [len(block["ids"])]}, "size long"
        )
        total_tokens = workspace.store(block_sizes).agg(F.sum("size")).first()[0] or 0
        layout = ShardLayout(total_tokens // tokens_per_shard + 1)
        token_counts = saved(
            shards.sum_counts_by_key(blocks, _count_tokens, layout), stored
        )
        vocabulary, mass, escape_mass = _build_alphabet(token_counts, layout, config)
        model = SuffixTree(
            config, vocabulary, [], total_tokens, mass, escape_mass / mass
        )

        levels, parent_level = [], replace(
            vocabulary, table=saved(_root_probabilities(model), workspace.store)
        )
        layout = replace(layout, span=int(vocabulary.numbered[-1]) + 1)
        while (
            len(levels) < config.max_depth
            and total_tokens
            and parent_level.numbered[-1]
        ):
            if (int(parent_level.numbered[-1]) + 1) * layout.span > np.iinfo(
                np.int64
            ).max:
                raise OverflowError(
                    "the tree has more transitions than 64-bit keys can tell apart"
                )
            with block_workspace.pop_all():
                blocks = saved(
                    (
                        _advance_to_next_level(blocks, parent_level, config)
                        if levels
                        else _encode(blocks, model)
                    ),
                    block_workspace.store,
                )
            with Workspace() as count_workspace:
                transition_counts = saved(
                    _count_transitions(blocks, layout), count_workspace.store
                )
                table = saved(
                    _smooth(transition_counts, layout.span, parent_level, config),
                    workspace.store,
                )
            levels.append(parent_level := _build_level(table, layout, config))
        block_workspace.close()
        return replace(model, levels=_prune(levels, config))


def score(docs: DataFrame, model: SuffixTree) -> DataFrame:
    """Return one row per row of ``docs`` (``doc_id``, ``text``), with the log10 probability of its full text.

    ``score`` comes from the tree and ``base_score`` from the unigram baseline; ``n_known`` counts the tokens seen in
    training.

    A null or empty text is scored as a single end token, and long texts are not truncated. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input gives empty output.
    """

    def extract_scores(_: int, block: Arrays) -> dict:
        return {
            "doc_id": pa.array(block["doc_id"], mask=block["has_id"] == 0),
            **{
                name: block[name]
                for name in ("n_tokens", "n_known", "base_score", "score")
            },
            "mean_context_length": block["depths"] / block["n_tokens"],
        }

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, mean_context_length double"

    def score_blocks(blocks: DataFrame) -> DataFrame:
        with Workspace() as block_workspace:
            blocks = _score_unigrams(blocks, model)
            for level in model.levels:
                with block_workspace.pop_all():
                    blocks = _score_level(
                        saved(blocks, block_workspace.store), level, model.growth
                    )
            return stored(shards.pieces_to_rows(blocks, extract_scores, schema))

    with Workspace() as workspace:
        blocks = saved(
            shards.build_blocks(select_id_and_text(docs), _tokenize_blocks),
            workspace.store,
        )
        num_passes = min(
            max(blocks.count() // docs.sparkSession.sparkContext.defaultParallelism, 1),
            _MAX_PASSES,
        )
        splits = (
            blocks.filter(F.col("owner") % num_passes == pass_index)
            for pass_index in range(num_passes)
        )
        return reduce(DataFrame.unionByName, map(score_blocks, splits))


def _tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    """Yield blocks of complete texts, dictionary-encoded as ``ids`` into the block's distinct hashed ``tokens``."""

    def build_block(parts: list[Arrays]) -> Arrays:
        arrays = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        tokens = pa.array(arrays["tokens"]).dictionary_encode()
        return arrays | {
            "tokens": tokens.dictionary.to_numpy(),
            "ids": tokens.indices.to_numpy().astype(np.int64),
        }

    parts = []
    for chunk in chunks(batches):
        words = Words.split(pc.ascii_lower(chunk["text"]))
        parts.append(
            {
                "doc_id": chunk["doc_id"].fill_null(0).to_numpy(),
                "has_id": chunk["doc_id"].is_valid().cast(pa.int64()).to_numpy(),
                "n_tokens": words.counts + 1,
                "tokens": np.insert(
                    words.hashes().view(np.int64), np.cumsum(words.counts), _END_TOKEN
                ),
            }
        )
        if sum(len(part["tokens"]) for part in parts) >= _TOKENS_PER_BLOCK:
            yield build_block(parts)
            parts = []
    if parts:
        yield build_block(parts)


def _get_tokens(block: Arrays) -> np.ndarray:
    return block["tokens"]


def _count_tokens(_: int, block: Arrays) -> Arrays:
    return {"key": block["tokens"], "count": np.bincount(block["ids"])}


def _sum_per_text(block: Arrays, values: np.ndarray) -> np.ndarray:
    """Sum the values of the block's remaining tokens by text. A text with no tokens ``left`` sums to 0."""
    lengths = block.get("left", block["n_tokens"])
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, counts_to_offsets(lengths[lengths > 0])[:-1]
    )
    return sums


def _is_frequent(counts: np.ndarray, config: TreeConfig) -> np.ndarray:
    return counts >= max(config.min_count, 2)


def _assign_symbols(
    vocab_shard: Arrays, id_offset: int, config: TreeConfig
) -> np.ndarray:
    """Return the symbol id of each token in a vocabulary shard."""
    is_end = vocab_shard["key"] == _END_TOKEN
    has_own_symbol = _is_frequent(vocab_shard["count"], config) & ~is_end
    return np.select(
        [has_own_symbol, is_end], [id_offset + np.cumsum(has_own_symbol), _END], _ESCAPE
    )


def _next_states(
    shard: Arrays, id_offset: int, size: int, config: TreeConfig
) -> np.ndarray:
    """Return the next-depth state id of each transition in a shard, or 0 if none. No context spans two texts."""
    has_next_state = _is_frequent(shard["count"], config)
    has_next_state[has_next_state] = shard["key"][has_next_state] % size != _END
    return np.where(has_next_state, id_offset + np.cumsum(has_next_state), 0)


def _build_alphabet(
    token_counts: DataFrame, layout: ShardLayout, config: TreeConfig
) -> tuple[Level, float, float]:
    """Return the vocabulary with its symbol id offsets, its total smoothed count, and that of the escape symbol."""

    def compute_stats(shard: Arrays) -> list[int]:
        symbols = _assign_symbols(shard, _ESCAPE, config)
        counts = shard["count"]
        rare_counts = counts[symbols == _ESCAPE]
        return [
            np.count_nonzero(symbols > _ESCAPE),
            counts.sum(),
            len(counts),
            rare_counts.sum(),
            len(rare_counts),
        ]

    symbols_per_shard, *shard_stats = _collect_shard_stats(
        token_counts, layout, compute_stats, 5
    )
    total, num_distinct, rare_total, num_rare = (
        int(values.sum()) for values in shard_stats
    )
    level = Level(token_counts, layout, _ESCAPE + counts_to_offsets(symbols_per_shard))
    return (
        level,
        total + config.pseudo_count * (num_distinct + 1),
        rare_total + config.pseudo_count * (num_rare + 1),
    )


def _build_level(table: DataFrame, layout: ShardLayout, config: TreeConfig) -> Level:
    def count_next_states(shard: Arrays) -> list[int]:
        return [np.count_nonzero(_next_states(shard, 0, layout.span, config))]

    return Level(
        table,
        layout,
        counts_to_offsets(_collect_shard_stats(table, layout, count_next_states, 1)[0]),
    )


def _collect_shard_stats(
    table: DataFrame,
    layout: ShardLayout,
    figures: Callable[[Arrays], list[int]],
    width: int,
) -> np.ndarray:
    """Collect ``width`` statistics from each shard to the driver, as one array per statistic."""

    def build_row(shard_id: int, shard: Arrays) -> dict:
        return {"shard": [shard_id], "figures": [np.array(figures(shard), np.int64)]}

    stats = np.zeros((layout.shards, width), np.int64)
    with Workspace() as workspace:
        for shard_id, values in workspace.store(
            shards.pieces_to_rows(table, build_row, "shard long, figures array<long>")
        ).collect():
            stats[shard_id] = values
    return stats.T


def _root_probabilities(model: SuffixTree) -> DataFrame:
    """Return the unigram ``probability`` of each symbol."""
    config = model.growth
    id_offsets = model.vocabulary.numbered
    mass = model.mass
    escape_prob = model.escape_probability

    def count_symbols(shard_id: int, vocab_shard: Arrays) -> Arrays:
        return {
            "key": _assign_symbols(vocab_shard, id_offsets[shard_id], config),
            "count": vocab_shard["count"],
        }

    def smooth(shard: Arrays) -> Arrays:
        unigram_probs = (shard["count"] + config.pseudo_count) / mass
        return {
            "key": shard["key"],
            "probability": np.where(
                shard["key"] == _ESCAPE, escape_prob, unigram_probs
            ),
        }

    return shards.map_pieces(
        shards.sum_counts_by_key(
            model.vocabulary.table, count_symbols, model.vocabulary.layout
        ),
        smooth,
    )


def _encode(
    blocks: DataFrame,
    model: SuffixTree,
    postprocess: Callable[[Arrays, np.ndarray], Arrays] = lambda block, counts: block,
) -> DataFrame:
    """Replace ``tokens`` with ``symbols``, then call ``postprocess`` on each block and its tokens' training counts."""
    config = model.growth
    id_offsets = model.vocabulary.numbered

    def build_lookup(
        shard_id: int, vocab_shard: Arrays
    ) -> Callable[[np.ndarray], Arrays]:
        symbols = _assign_symbols(vocab_shard, id_offsets[shard_id], config)
        return lambda keys: lookup_values(
            keys, vocab_shard["key"], symbol=symbols, count=vocab_shard["count"]
        )

    def encode_block(block: Arrays, matches: Arrays) -> Arrays:
        del block["tokens"]
        return postprocess(
            block
            | {"symbols": np.where(matches["count"] > 0, matches["symbol"], _ESCAPE)},
            matches["count"],
        )

    return shards.lookup_join(
        blocks,
        _get_tokens,
        model.vocabulary.table,
        model.vocabulary.layout,
        build_lookup,
        encode_block,
    )


def _states_and_symbols(block: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and symbol of each token with a state at this depth. Histories start with the end symbol."""
    if "states" in block:
        return block["states"], block["symbols"]
    symbols = block["symbols"][block["ids"]]
    return np.roll(symbols, 1), symbols


def _transition_keys(block: Arrays, size: int) -> np.ndarray:
    """Return the transition key of each token that has a state. ``size`` is the alphabet size."""
    states, symbols = _states_and_symbols(block)
    return states * size + symbols


def _advance_block(
    block: Arrays, next_states: np.ndarray, **token_arrays: np.ndarray
) -> Arrays:
    """Filter the block to the tokens that follow a transition to a deeper state, adding their ``token_arrays``."""
    states = np.roll(next_states, 1)
    indices = np.flatnonzero(states)
    token_arrays |= {"states": states, "symbols": _states_and_symbols(block)[1]}
    passthrough = {name: values for name, values in block.items() if name != "ids"}
    filtered = {name: values[indices] for name, values in token_arrays.items()}
    return passthrough | filtered | {"left": _sum_per_text(block, np.sign(states))}


def _count_transitions(blocks: DataFrame, layout: ShardLayout) -> DataFrame:
    """Count how often each symbol follows each state at the current depth, keeping that state's ``parent``."""

    def emit_counts(_: int, block: Arrays) -> Arrays:
        keys = _transition_keys(block, layout.span)
        return {
            "key": keys,
            "count": np.ones_like(keys),
            "parent": block.get("parents", np.full_like(keys, _ROOT)),
        }

    return shards.sum_counts_by_key(blocks, emit_counts, layout)


def _advance_to_next_level(
    blocks: DataFrame, level: Level, config: TreeConfig
) -> DataFrame:
    """Advance the blocks from this level's states to the next level's."""
    alphabet_size = level.layout.span
    id_offsets = level.numbered

    def filter_frequent(shard: Arrays) -> Arrays:
        return {
            name: shard[name][_is_frequent(shard["count"], config)]
            for name in ("key", "count")
        }

    def build_lookup(shard_id: int, shard: Arrays) -> Callable[[np.ndarray], Arrays]:
        next_states = _next_states(shard, id_offsets[shard_id], alphabet_size, config)
        return lambda keys: lookup_values(keys, shard["key"], next=next_states)

    def advance(block: Arrays, matches: Arrays) -> Arrays:
        return _advance_block(
            block, matches["next"], parents=_states_and_symbols(block)[0]
        )

    table = shards.map_pieces(level.table, filter_frequent)
    return shards.lookup_join(
        blocks,
        lambda block: _transition_keys(block, alphabet_size),
        table,
        level.layout,
        build_lookup,
        advance,
    )


def _smooth(
    transition_counts: DataFrame, size: int, parent_level: Level, config: TreeConfig
) -> DataFrame:
    """Compute each transition's smoothed ``probability`` and each candidate state's ``surplus``.

    The surplus is the state's count times (divergence from its parent - ``min_divergence``). Divergence is estimated
    leave-one-out; otherwise every sparse context would appear to diverge. A state's transitions, at most one per
    symbol, are co-located in one shard.
    """

    def get_parent_keys(shard: Arrays) -> np.ndarray:
        return shard["parent"] * size + shard["key"] % size

    def build_lookup(_: int, shard: Arrays) -> Callable[[np.ndarray], Arrays]:
        return lambda keys: lookup_values(
            keys, shard["key"], inherited=shard["probability"]
        )

    def smooth_shard(shard: Arrays, matches: Arrays) -> Arrays:
        starts = shards.run_starts(shard["key"] // size)
        state_counts = np.add.reduceat(shard["count"], starts)
        num_symbols = np.diff(starts, append=len(shard["key"]))
        is_candidate = _is_frequent(state_counts, config)
        keep_mask = np.repeat(is_candidate, num_symbols)
        counts = shard["count"][keep_mask]
        parent_probs = matches["inherited"][keep_mask]
        starts = starts[is_candidate]
        state_counts = state_counts[is_candidate]
        num_symbols = num_symbols[is_candidate]
        backoff_probs = (
            np.repeat(config.discount * num_symbols / state_counts, num_symbols)
            * parent_probs
        )
        leave_one_out_probs = (
            np.maximum(counts - 1 - config.discount, 0)
            / np.repeat(state_counts - 1, num_symbols)
            + backoff_probs
        )
        gain = np.add.reduceat(
            counts * np.log2(leave_one_out_probs / parent_probs),
            counts_to_offsets(num_symbols)[:-1],
        )
        return {
            "key": shard["key"][keep_mask],
            "count": counts,
            "probability": (counts - config.discount)
            / np.repeat(state_counts, num_symbols)
            + backoff_probs,
            "state": shard["key"][starts] // size,
            "parent": shard["parent"][starts],
            "seen": state_counts,
            "kinds": num_symbols,
            "surplus": gain - state_counts * config.min_divergence,
        }

    return shards.lookup_join(
        transition_counts,
        get_parent_keys,
        parent_level.table,
        parent_level.layout,
        build_lookup,
        smooth_shard,
    )


def _prune(levels: list[Level], config: TreeConfig) -> list[Level]:
    """Flag the states that pass the divergence test. The rest keep only the transitions that lead to deeper states.

    A state that fails on its own still passes if the surplus of its descendants outweighs its deficit.
    """

    def prune_shard(shard: Arrays, matches: Arrays) -> Arrays:
        surplus = shard["surplus"] + matches.get("gain", 0)
        keep_mask = np.repeat(surplus > 0, shard["kinds"]) | _is_frequent(
            shard["count"], config
        )
        del shard["probability"]
        transitions = {name: shard[name][keep_mask] for name in ("key", "count")}
        return (
            shard
            | transitions
            | {"surplus": surplus, "passes": (surplus > 0).astype(np.int64)}
        )

    def emit_gains(_: int, shard: Arrays) -> Arrays:
        return {"key": shard["parent"], "count": np.maximum(shard["surplus"], 0)}

    def build_lookup(_: int, shard: Arrays) -> Callable[[np.ndarray], Arrays]:
        return lambda keys: lookup_values(keys, shard["key"], gain=shard["count"])

    pruned = []
    for level in reversed(levels):
        if pruned:
            layout = ShardLayout(level.layout.shards)
            child_gains = shards.sum_counts_by_key(pruned[0].table, emit_gains, layout)
            table = shards.lookup_join(
                level.table,
                lambda shard: shard["state"],
                child_gains,
                layout,
                build_lookup,
                prune_shard,
            )
        else:
            table = shards.map_pieces(level.table, lambda shard: prune_shard(shard, {}))
        pruned.insert(0, replace(level, table=saved(table, stored)))
    return pruned


def _score_unigrams(blocks: DataFrame, model: SuffixTree) -> DataFrame:
    pseudo_count = model.growth.pseudo_count
    mass = model.mass
    escape_prob = model.escape_probability

    def add_unigram_scores(block: Arrays, counts: np.ndarray) -> Arrays:
        unigram_probs = (counts + pseudo_count) / mass
        base_scores = _sum_per_text(block, np.log10(unigram_probs)[block["ids"]])
        return block | {
            "n_known": _sum_per_text(block, np.sign(counts)[block["ids"]]),
            "base_score": base_scores,
            "score": base_scores,
            "depths": np.zeros_like(block["n_tokens"]),
            "root": np.where(block["symbols"] == _ESCAPE, escape_prob, unigram_probs),
        }

    return _encode(blocks, model, add_unigram_scores)


def _score_level(blocks: DataFrame, level: Level, config: TreeConfig) -> DataFrame:
    """Rescore the tokens whose state at this depth is retained. ``inherited`` is 0 below a pruned state."""
    alphabet_size = level.layout.span
    id_offsets = level.numbered

    def build_lookup(shard_id: int, shard: Arrays) -> Callable[[np.ndarray], Arrays]:
        transitions = {
            "count": shard["count"],
            "next": _next_states(shard, id_offsets[shard_id], alphabet_size, config),
        }
        state_stats = {
            name: shard[name] * shard["passes"] for name in ("seen", "kinds")
        }

        def lookup(keys: np.ndarray) -> Arrays:
            return lookup_values(keys, shard["key"], **transitions) | lookup_values(
                keys // alphabet_size, shard["state"], **state_stats
            )

        return lookup

    def rescore_block(block: Arrays, matches: Arrays) -> Arrays:
        parent_probs = (
            block.pop("root")[block["ids"]] if "root" in block else block["inherited"]
        )
        indices = np.flatnonzero((matches["seen"] > 0) & (parent_probs > 0))
        counts, state_counts, num_symbols = (
            matches[name][indices] for name in ("count", "seen", "kinds")
        )
        probs, score_deltas = np.zeros((2, len(parent_probs)))
        parent_probs = parent_probs[indices]
        smoothed_probs = (
            np.maximum(counts - config.discount, 0)
            + config.discount * num_symbols * parent_probs
        ) / state_counts
        probs[indices], score_deltas[indices] = smoothed_probs, np.log10(
            smoothed_probs / parent_probs
        )
        text_offsets = counts_to_offsets(block.get("left", block["n_tokens"]))
        return _advance_block(block, matches["next"], inherited=probs) | {
            "score": block["score"] + _sum_per_text(block, score_deltas),
            "depths": block["depths"] + np.diff(np.searchsorted(indices, text_offsets)),
        }

    return shards.lookup_join(
        blocks,
        lambda block: _transition_keys(block, alphabet_size),
        level.table,
        level.layout,
        build_lookup,
        rescore_block,
    )
