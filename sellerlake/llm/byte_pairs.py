"""Byte-pair encoding and decoding, by queries of an in-process database on each partition.

Texts are cut into words by a pattern. The tokens of all new words of a partition are rows of one table, each with its
place and the token after it. A recursive query joins them with the table of merges and contracts the leftmost of
each word's pairs of least rank, until no word has a pair left to merge. Decoding is an aggregation of the tokens'
bytes in order of place.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How texts are cut into words before merging, as the 50k byte-level vocabularies expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two words. The pattern always cuts before it, so long texts may be read in parts.
EDGE = regex.compile(r"(?<=\S) (?=\S)")
#: Characters or tokens handled by one query.
BLOCK = 1 << 19
#: Encoded words that a task remembers; it starts anew beyond them.
REMEMBERED = 1 << 19

#: ``best`` holds a word's least rank and, of the pairs with that rank, the first place. The pair's left row goes, its
#: right row becomes the merged token. A word without such a pair is ``done`` and leaves the recursion.
MERGE = """
WITH RECURSIVE steps(word, place, id, next, rank, done) AS (
    SELECT word, place, id, next, rank, false FROM bytes LEFT JOIN merges ON id = first AND next = second
    UNION ALL
    SELECT word, place, id, next, merges.rank, done FROM (
        SELECT word,
               CASE WHEN place > spot THEN place - 1 ELSE place END AS place,
               CASE WHEN place = spot + 1 THEN merged ELSE id END AS id,
               CASE WHEN place = spot - 1 THEN merged ELSE next END AS next,
               spot IS NULL AS done
        FROM steps LEFT JOIN (
            SELECT word, (best // 4294967296)::INT AS merged, best % 4294967296 AS spot FROM (
                SELECT word, min(rank * 4294967296 + place) AS best FROM steps WHERE rank IS NOT NULL GROUP BY word
            )
        ) USING (word)
        WHERE NOT steps.done AND place IS DISTINCT FROM spot
    ) LEFT JOIN merges ON NOT done AND id = first AND next = second
)
SELECT word, place, id FROM steps WHERE done ORDER BY word, place
"""
JOIN_BYTES = """
SELECT text, CASE WHEN count(hex) = count(*) THEN unhex(string_agg(hex, '' ORDER BY place)) ELSE error('ids without a token') END
FROM tokens LEFT JOIN vocabulary USING (id) GROUP BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: the bytes of every token and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merges_of(ranks: dict[bytes, int]) -> np.ndarray:
    """Every pair of tokens that make up a third, as columns: first, second and the merged token's rank."""
    pairs = [
        (ranks[token[:i]], ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    return np.array(pairs, dtype=np.int32).reshape(-1, 3).T


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``BLOCK`` characters, cut where words are cut anyway."""
    at = 0
    while edge := EDGE.search(text, at + BLOCK):
        yield text[at : edge.start()]
        at = edge.start()
    yield text[at:]


def _grouped(parts: Iterator[tuple[int, str | np.ndarray]]) -> Iterator[list[tuple[int, str | np.ndarray]]]:
    """The numbered parts in groups of about ``BLOCK`` characters or tokens."""
    group, size = [], 0
    for i, part in parts:
        group.append((i, part))
        size += len(part)
        if size >= BLOCK:
            yield group
            group, size = [], 0
    yield group


class Encoder:
    """Encodes the words of one task; ``merges`` are those of ``merges_of``, ``single`` the id of every single byte."""

    def __init__(self, merges: np.ndarray, single: np.ndarray, pattern: str) -> None:
        self.single, self.split, self.known = single, regex.compile(pattern).findall, {}
        self.db = duckdb.connect(config={"threads": 1})
        table = pa.table(dict(zip(("first", "second", "rank"), merges)))
        self.db.register("given", table)
        self.db.execute("CREATE TABLE merges AS SELECT first, second, rank::BIGINT AS rank FROM given")

    def learn(self, words: list[str]) -> None:
        """Merges the words' bytes and remembers their ids."""
        encoded = [word.encode() for word in words]
        lengths = np.array([len(b) for b in encoded])
        starts = np.cumsum(lengths) - lengths
        ids = self.single[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        following = np.append(ids[1:], -1).astype(np.int32)
        following[starts + lengths - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "place": np.arange(len(ids)) - np.repeat(starts, lengths), "id": ids, "next": following,
        }
        self.db.register("bytes", pa.table(columns))
        merged = self.db.sql(MERGE).to_arrow_table()
        ends = np.searchsorted(merged["word"].to_numpy(), np.arange(len(words)), side="right") * 4
        data, start = merged["id"].to_numpy().astype("<u4").tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self.known[word] = data[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        found = [[] for _ in texts]
        for group in _grouped((i, part) for i, text in enumerate(texts) for part in _parts(text)):
            words = [(i, self.split(part)) for i, part in group]
            if len(self.known) > REMEMBERED:
                self.known = {}
            if new := {word for _, part in words for word in part} - self.known.keys():
                self.learn(list(new))
            for i, part in words:
                found[i].append(b"".join(map(self.known.__getitem__, part)))
        return [b"".join(parts) for parts in found]


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every row of ``docs``, from its whole ``text``.

    ``ids`` are little-endian unsigned 32-bit integers, one after the other. ``ranks`` must hold every single byte.
    Text that looks like a special token is ordinary text. Null and empty texts have no tokens. Repeated rows and null
    ids are kept as they are. Time grows with the square of the length of a single word, not of a text.
    """
    merges = merges_of(ranks)
    single = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int32)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(merges, single, pattern)
        for batch in batches:
            ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            columns = [batch.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, n_tokens long, ids binary")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens``, as returned by ``encode``, with the ``bytes`` that their ``ids`` stand for.

    No ids give no bytes. The ids must be in ``ranks``; any other is an error.
    """
    vocabulary = {"id": np.array(list(ranks.values()), dtype=np.uint32), "hex": [token.hex() for token in ranks]}

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        db = duckdb.connect(config={"threads": 1})
        db.register("given", pa.table(vocabulary))
        db.execute("CREATE TABLE vocabulary AS FROM given")
        for batch in batches:
            ids = [np.frombuffer(x, dtype="<u4") for x in batch.column("ids").to_pylist()]
            found = [[] for _ in ids]
            for group in _grouped((i, x[at : at + BLOCK]) for i, x in enumerate(ids) for at in range(0, len(x), BLOCK)):
                numbers, parts = [i for i, _ in group], [part for _, part in group]
                flat = np.concatenate([np.zeros(0, dtype=np.uint32), *parts])
                text = np.repeat(np.array(numbers, dtype=np.int32), [len(part) for part in parts])
                db.register("tokens", pa.table({"text": text, "place": np.arange(len(flat)), "id": flat}))
                for i, part in db.sql(JOIN_BYTES).fetchall():
                    found[i].append(part)
            column = pa.array([b"".join(parts) for parts in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "bytes"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "bytes")
    return tokens.drop("bytes").mapInArrow(decoded, f"{schema}, bytes binary")
