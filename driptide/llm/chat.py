"""Format conversations as prefix trees so that shared leading turns are trained on only once.

Sorting conversations by their turn hashes gives a depth-first traversal of the prefix tree.
Range partitioning on that order avoids skew, even when most conversations share a first turn.
Each task traverses its partition with a stack and emits a tree whenever it reaches a size limit.
A conversation with a unique first turn forms its own tree and skips this second shuffle.

A tree stores the tokens of its turns in depth-first order. A token may attend to earlier tokens in
its own turn and to that turn's ``ancestors``, and its position id counts only those tokens. The
model therefore sees each conversation exactly as it would in isolation.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr
from tokenizers import Tokenizer, decoders, pre_tokenizers

from driptide.llm import arrays
from driptide.llm.bpe import Decoder
from driptide.llm.tasks import (
    Columns,
    arrow_schema,
    map_batches,
    map_column_batches,
    cache_per_worker,
    to_batch,
)
from driptide.llm.vocabulary import Vocabulary, read_tokenizer
from driptide.operators.joins import lookup_join
from driptide.workspace import stage_to_parquet

T = TypeVar("T")
Turn = tuple[str, str]

_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, ancestors: array<struct<start: int, end: int>>,
        n_conversations: int>>,
    conversations array<struct<conv_id: bigint, last_node: int>>"""
_CONVERSATION_SCHEMA = """
    conv_id bigint, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string"""
# Approximate batch size, in tokens, for writing trees and decoding conversations.
_TOKENS_PER_BATCH = 100_000
# Pre-tokenization regex used by byte-level tokenizers.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum text length for rank-based BPE, which is quadratic in word length.
_MAX_RANKED_CHARS = 16_000


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that formats a turn as ``opening``, role, ``divider``, text and ``closing``.

    These markers and the ``reserved`` markers of other templates are control strings. Roles and
    texts are escaped by doubling every backslash and inserting one after the first character of
    each control string, as in ``<\/s>``. Loss is computed only on the text of ``trained_roles``.
    """

    opening: str = "<s>"
    divider: str = "[TEXT]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Allow brackets only at the ends so a control string can't form across a text boundary.
        is_bracketed = re.compile(r"[<\[][^<>\[\]\\]+[>\]]").fullmatch
        if (
            not all(map(is_bracketed, self.markers + self.reserved))
            or len(set(self.markers)) < 3
        ):
            raise ValueError(
                "control strings must differ, and look like <name> or [name]"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in self.markers + self.reserved:
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a formatted conversation into ``(role, text)`` pairs."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, self.markers)), formatted, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def build_prefix_trees(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    max_tokens: int = 8192,
    max_conversations: int = 4096,
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_ids``, ``position_ids`` and ``loss_mask`` are parallel arrays. Each entry in ``nodes``
    describes a turn: its token range from ``start`` to ``end``, the ranges of its ``ancestors``,
    and the number of conversations that share it, which is its loss weight. ``conversations`` maps
    each conversation to its last node. The tokenizer must be byte-level; the markers are assigned
    the next three ids after its vocabulary.

    A conversation that would push a tree over either limit starts a new tree. Conversations are
    never truncated, even if they exceed ``max_tokens``, so each one must fit in a single task.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows become
    repeated turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored, and empty input produces no trees.
    """
    get_encoder = _broadcast_encoder(turns.sparkSession, tokenizer_path, template)
    turn_sql = "struct(turn IS NULL, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    sorted_turns = (
        f"transform(sort_array(collect_list({turn_sql})), t -> struct(t.role, t.text))"
    )
    sort_keys = expr("transform(turns, t -> xxhash64(t.role, t.text))"), col("conv_id")
    schema = arrow_schema(_TREE_SCHEMA)

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = (
            (
                conv_id.as_py(),
                [(turn["role"], turn["text"]) for turn in conv_turns.as_py()],
            )
            for batch in batches
            for conv_id, conv_turns in zip(*batch.columns)
        )
        trees = _build_trees(
            conversations, get_encoder(), max_tokens, max_conversations
        )
        for tree_batch in _batch_by_tokens(
            trees, lambda tree: tree.n_tokens + len(tree.members)
        ):
            yield to_batch(list(zip(*(tree.row() for tree in tree_batch))), schema)

    # Unlike conv_id, the struct key is never null, so the joins can reuse the groupBy partitioning.
    keyed = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS key", "turn", "role", "text"
    )
    grouped = keyed.groupBy("key").agg(expr(sorted_turns).alias("turns"))
    candidates = _find_shared_prefix_candidates(keyed)
    shared, unshared = (
        grouped.join(candidates, "key", how).select("key.conv_id", "turns")
        for how in ("semi", "anti")
    )
    ordered = shared.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_batches(ordered, build_batches, _TREE_SCHEMA).union(
        map_batches(unshared, build_batches, _TREE_SCHEMA)
    )


def read_conversations(
    trees: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct conversations from the output of `build_prefix_trees`.

    Each conversation is decoded from the tokens its last token attends to. The result contains
    ``conv_id``, the ``formatted`` text, its parsed ``turns``, and the unescaped ``loss_text``
    selected by the loss mask.
    """
    spark = trees.sparkSession
    get_decoder = cache_per_worker(
        spark,
        Decoder,
        _load_tokenizer_with_markers(spark, tokenizer_path, template).to_str(),
    )

    def decode(rows: Sequence[np.ndarray]) -> list[str]:
        offsets = arrays.sizes_to_offsets(np.array(list(map(len, rows))))
        return (
            get_decoder()
            .decode(arrays.to_list_array(offsets, np.concatenate(rows)))
            .to_pylist()
        )

    def decode_trees(*columns: pa.Array) -> Iterator[Columns]:
        for batch in _batch_by_tokens(
            _iter_attended_tokens(*columns), lambda row: len(row[1])
        ):
            conv_ids, attended_tokens, loss_tokens = zip(*batch)
            formatted = decode(attended_tokens)
            turns = list(map(template.parse, formatted))
            yield conv_ids, formatted, turns, list(
                map(template.unescape, decode(loss_tokens))
            )

    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return map_column_batches(projected, decode_trees, _CONVERSATION_SCHEMA)


def _find_shared_prefix_candidates(turns: DataFrame) -> DataFrame:
    """Return the ``key`` of each conversation that may share a first turn, using only hashes."""
    turn_window = Window.partitionBy("key").orderBy(asc_nulls_last("turn"))
    first_turns = stage_to_parquet(
        turns.selectExpr(
            "key", "turn", "xxhash64(ifnull(role, ''), ifnull(text, '')) AS opening"
        )
        .withColumn("rank", F.rank().over(turn_window))
        .filter("rank = 1")
        .select("key", "opening")
    )
    shared_hashes = stage_to_parquet(
        first_turns.groupBy("opening").count().filter("count > 1").select("opening")
    )
    return stage_to_parquet(
        lookup_join(first_turns, shared_hashes, "opening", "semi").select("key")
    )


def _iter_attended_tokens(
    *columns: pa.Array,
) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """Yield each conversation's id, attended tokens, and the subset selected by the loss mask."""
    for ids, mask, nodes, conversations in zip(*columns):
        ids = np.asarray(ids.values)
        mask = np.asarray(mask.values)
        for conversation in conversations.as_py():
            last_node = nodes[conversation["last_node"]].as_py()
            spans = [*last_node["ancestors"], last_node]
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            yield conversation["conv_id"], ids[indices], ids[indices[mask[indices]]]


class _TurnEncoder:
    """Turn encoder that uses rank-based BPE when `_get_mergeable_tokens` supports the tokenizer.

    Only template markers are encoded as special tokens.
    """

    def __init__(
        self,
        tokenizer_json: str,
        marker_ids: list[int],
        token_to_id: dict[bytes, int],
        template: ChatTemplate,
    ) -> None:
        self._json = tokenizer_json
        self._markers = marker_ids
        self._template = template
        self._ranks = {token: rank for rank, token in enumerate(token_to_id)}
        self._id_of_rank = np.array(list(token_to_id.values()), np.int32)

    def encode(self, turn: Turn) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for a turn."""
        role_ids, text_ids = (
            self._encode_text(self._template.escape(part)) for part in turn
        )
        opening, divider, closing = self._markers
        ids = np.concatenate(
            [[opening], role_ids, [divider], text_ids, [closing]], dtype=np.int32
        )
        mask = np.zeros(len(ids), bool)
        mask[len(role_ids) + 2 : -1] = turn[0] in self._template.trained_roles
        return ids, mask

    def _encode_text(self, text: str) -> np.ndarray:
        if self._ranks and len(text) <= _MAX_RANKED_CHARS:
            return self._id_of_rank[
                self._by_ranks.encode_to_numpy(text, disallowed_special=())
            ]
        return np.array(
            self._by_merges.encode(text, add_special_tokens=False).ids, np.int32
        )

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=_WORD_PATTERN, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _by_merges(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = True
        return tokenizer


@dataclass
class _Node:
    turn: Turn
    ids: np.ndarray
    mask: np.ndarray
    number: int
    start: int
    ancestors: list[tuple[int, int]]
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.ids)

    def positions(self) -> np.ndarray:
        prefix_length = sum(end - start for start, end in self.ancestors)
        return np.arange(prefix_length, prefix_length + len(self.ids), dtype=np.int32)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token ranges of this node and its ancestors, merging adjacent ranges."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _Tree:
    """A prefix tree being built. ``path`` holds the nodes of the last conversation added."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    members: list[tuple[int | None, int]] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_with(self, turns: list[Turn]) -> list[_Node]:
        pairs = enumerate(zip(self.path, turns))
        return self.path[
            : next((i for i, (node, turn) in pairs if node.turn != turn), len(turns))
        ]

    def add(self, conv_id: int | None, turns: list[Turn], encoded: list[tuple]) -> None:
        self.path = self.shared_with(turns)
        for turn, encoding in list(zip(turns, encoded))[len(self.path) :]:
            ancestors = self.path[-1].lineage() if self.path else []
            self.nodes.append(
                _Node(turn, *encoding, len(self.nodes), self.n_tokens, ancestors)
            )
            self.path.append(self.nodes[-1])
        for node in self.path:
            node.n_conversations += 1
        self.members.append((conv_id, self.path[-1].number))

    def row(self) -> tuple:
        return (
            np.concatenate([node.ids for node in self.nodes]),
            np.concatenate([node.positions() for node in self.nodes]),
            np.concatenate([node.mask for node in self.nodes]),
            [
                (node.start, node.end, node.ancestors, node.n_conversations)
                for node in self.nodes
            ],
            self.members,
        )


def _build_trees(
    conversations: Iterable[tuple[int | None, list[Turn]]],
    encoder: _TurnEncoder,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[_Tree]:
    tree = _Tree()
    for conv_id, turns in conversations:
        prefix = [(node.ids, node.mask) for node in tree.shared_with(turns)]
        suffix = [encoder.encode(turn) for turn in turns[len(prefix) :]]
        overflows = (
            suffix and tree.n_tokens + sum(len(ids) for ids, _ in suffix) > max_tokens
        )
        if tree.members and (
            not prefix or overflows or len(tree.members) >= max_conversations
        ):
            yield tree
            tree = _Tree()
        tree.add(conv_id, turns, prefix + suffix)
    if tree.members:
        yield tree


def _batch_by_tokens(
    items: Iterable[T], count_tokens: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group items into batches, flushing each once it reaches or exceeds `_TOKENS_PER_BATCH`."""
    batch, n_tokens = [], 0
    for item in items:
        batch.append(item)
        n_tokens += count_tokens(item)
        if n_tokens >= _TOKENS_PER_BATCH:
            yield batch
            batch, n_tokens = [], 0
    if batch:
        yield batch


def _broadcast_encoder(
    spark: SparkSession, path: str, template: ChatTemplate
) -> Callable[[], _TurnEncoder]:
    tokenizer = _load_tokenizer_with_markers(spark, path, template)
    marker_ids = list(map(tokenizer.token_to_id, template.markers))
    build_encoder = partial(_TurnEncoder, template=template)
    return cache_per_worker(
        spark,
        build_encoder,
        tokenizer.to_str(),
        marker_ids,
        _get_mergeable_tokens(tokenizer),
    )


def _load_tokenizer_with_markers(
    spark: SparkSession, path: str, template: ChatTemplate
) -> Tokenizer:
    """Load the tokenizer, add the markers as special tokens, and disable truncation and padding."""
    tokenizer = Tokenizer.from_str(read_tokenizer(spark, path))
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.decoder, decoders.ByteLevel
    ):
        raise ValueError(
            "the tokenizer must be byte-level and give texts back unchanged"
        )
    tokenizer.add_special_tokens(list(template.markers))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _get_mergeable_tokens(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map mergeable tokens to their ids in merge order, or return ``{}`` if other rules apply.

    Ranking these tokens gives the same encoding as ranking the merges, but is several times faster.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    uses_byte_level_regex = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer.add_prefix_space
        or not all(token.special for token in added_tokens)
    ):
        return {}
    try:
        vocabulary = Vocabulary(tokenizer.to_str())
    except ValueError:
        return {}
    return dict(
        zip((token.encode("latin-1") for token in vocabulary.spellings), vocabulary.ids)
    )
