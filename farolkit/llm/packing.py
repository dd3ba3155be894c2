"""Training sequences packed with related documents, found by BM25."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import checkpointed
from .shingles import list_array

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
#: A shard of the index ends with the document that fills it.
SHARD_TOKENS = 2_000_000
SHARD_DOCUMENTS = 4_000
#: A document is placed among others by so many of its most telling terms.
TELLING_TERMS = 12
K1, B = 1.2, 0.75
#: Terms that more than this share of a shard's documents hold are scored by a matrix product.
COMMON_SHARE = 0.04
#: Words whose tokens a Python worker remembers.
KNOWN_WORDS = 800_000


class TokenBytes:
    """Token ids of texts as packed little-endian unsigned 32-bit integers.

    Byte-level vocabularies with word splitting never join characters across a single space
    or line break between two visible characters.  Texts are cut there, and a word that was
    seen before isn't tokenized again.  A text with wider gaps is tokenized as a whole.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self._encode("\n")
        self.marks = {mark: self._encode(mark) for mark in ".,"}
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4").tobytes()

    def _learn(self, words: list[str], before: str) -> list[bytes]:
        """Tokens of each word after ``before``: all words in one text, one to a line."""
        ids = self._encode("\n".join(before + word for word in words))
        ends = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.line_break, "<u4")[0])
        return [ids[4 * a : 4 * b] for a, b in zip([0, *(ends + 1).tolist()], [*ends.tolist(), len(ids) // 4])]

    def __call__(self, texts: list[str]) -> list[bytes]:
        # A special token ends the text before it, which changes how spaces there are read.
        whole = {k: self._encode(text) for k, text in enumerate(texts) if any(token in text for token in self.special)}
        plain = iter(self._by_words([text for k, text in enumerate(texts) if k not in whole]))
        return [whole[k] if k in whole else next(plain) for k in range(len(texts))]

    def _by_words(self, texts: list[str]) -> list[bytes]:
        # "a b\nc" becomes "\na", "b", "\nc": the first word follows a line break that is taken off again.
        cut = [("\n" + text).replace("\n", " \n").split(" ")[1:] for text in texts]
        values = [list(map(self.known.get, words)) for words in cut]
        new = {word for words, found in zip(cut, values) if None in found for word, value in zip(words, found) if value is None}
        # A full stop or comma after a letter or digit is split off by the tokenizer too.
        marked = {word for word in new if word[-1:] in self.marks and word[-2:-1].isascii() and word[-2:-1].isalnum()}
        new = (new - marked) | {stem for word in marked if (stem := word[:-1]) not in self.known}
        after_gap = {word for word in new if not word.lstrip("\n") or word[-1].isspace() or word.removeprefix("\n")[0].isspace()}
        spaced = [word for word in new - after_gap if word[0] != "\n"]
        first = [word for word in new - after_gap if word[0] == "\n"]
        learned = dict(zip(spaced, self._learn(spaced, " ")))
        learned |= zip(first, (self.line_break + ids for ids in self._learn([word[1:] for word in first], "")))
        learned |= {word: (self.known.get(word[:-1]) or learned[word[:-1]]) + self.marks[word[-1]] for word in marked}
        if len(self.known) < KNOWN_WORDS:
            self.known |= learned
        out = []
        for text, words, found in zip(texts, cut, values):
            if None in found:
                if after_gap and not after_gap.isdisjoint(words):
                    out.append(self._encode(text))
                    continue
                found = [learned[word] if value is None else value for word, value in zip(words, found)]
            out.append(b"".join(found)[len(self.line_break) :])
        return out


@cache
def token_bytes(tokenizer_file: str) -> TokenBytes:
    """One for each Python worker, which keeps the words of its earlier tasks."""
    return TokenBytes(tokenizer_file)


class Corpus:
    """What BM25 needs to know of all documents: how rare each term is, and their mean length."""

    def __init__(self, holders: np.ndarray, tokens: int) -> None:
        documents = holders[SEPARATOR]  # every document ends with one
        self.holders = holders
        self.rarity = np.log(1 + (documents - holders + 0.5) / (holders + 0.5))
        self.mean_length = tokens / max(documents, 1)

    def weights(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, term, BM25 weight) of each document's distinct terms, in order."""
        document, term, frequency = _distinct_terms(tokens, lengths)
        norm = K1 * (1 - B + B * lengths[document] / self.mean_length)
        return document, term, self.rarity[term] * frequency * (K1 + 1) / (frequency + norm)


def _distinct_terms(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bits = 8 * tokens.itemsize
    kind = np.uint32 if bits == 16 and len(lengths) <= 1 << 16 else np.uint64  # shorter keys are sorted faster
    keys = np.repeat(np.arange(len(lengths), dtype=kind) << kind(bits), lengths)
    keys |= tokens
    keys.sort()
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return (keys[first] >> kind(bits)).astype(np.int64), (keys[first] & kind((1 << bits) - 1)).astype(np.int64), \
        np.diff(np.concatenate((first, [len(keys)])))


def telling_terms(tokens: np.ndarray, lengths: np.ndarray, corpus: Corpus) -> tuple[np.ndarray, np.ndarray]:
    """Each document's terms of most weight, the most widely held first, and how many each has.

    Sorted by them, documents of one subject lie together, and within it those of one part of it.
    """
    document, term, weight = corpus.weights(tokens, lengths)
    shared = np.flatnonzero((corpus.holders[term] > 1) & (term != SEPARATOR))
    document, term, weight = document[shared], term[shared], weight[shared]
    # Positive floats are in the order of their bits; equal weights stay in the order of their terms.
    heaviest_first = np.uint64(0xFFFFFFFF) - weight.astype(np.float32).view(np.uint32)
    by_weight = np.argsort((document.astype(np.uint64) << np.uint64(32)) | heaviest_first, kind="stable")
    begins = np.searchsorted(document, np.arange(len(lengths)))
    best = by_weight[np.arange(len(document)) - begins[document] < TELLING_TERMS]
    best = best[np.lexsort((term[best], -corpus.holders[term[best]], document[best]))]
    return term[best], np.bincount(document[best], minlength=len(lengths))


def _common_scores(document: np.ndarray, term: np.ndarray, weight: np.ndarray, holders: np.ndarray, count: int) -> np.ndarray:
    """What common terms add to the score of each pair (seed, neighbour), as one product of matrices.

    Their postings hold most of the index, and a product costs far less than reading them for every seed.
    """
    common = np.flatnonzero(holders > COMMON_SHARE * count)
    scores = np.zeros((count, count), np.float32)
    row = np.full(len(holders), -1)
    for at in range(0, len(common), 1024):
        row[:] = -1
        row[common[at : at + 1024]] = np.arange(len(common[at : at + 1024]))
        held = np.flatnonzero(row[term] >= 0)
        weights = np.zeros((len(common[at : at + 1024]), count), np.float32)
        weights[row[term[held]], document[held]] = weight[held]
        scores += (weights > 0).T.astype(np.float32) @ weights
    return scores


def related_order(tokens: np.ndarray, lengths: np.ndarray, corpus: Corpus) -> np.ndarray:
    """The documents of a shard in the order in which they fill sequences.

    A seed document leaves a sequence partly filled; its best unused neighbours by BM25
    follow until the sequence is full.  The neighbour that is cut there seeds the next one.
    When no unused document shares a term, the first unused one follows.
    """
    count = len(lengths)
    document, term, weight = corpus.weights(tokens, lengths)
    holders = np.bincount(term)
    by_common_terms = _common_scores(document, term, weight, holders, count)
    # Terms that a single document holds find nothing.
    useful = np.flatnonzero((holders[term] > 1) & (holders[term] <= COMMON_SHARE * count))
    narrow = np.uint16 if len(holders) <= 1 << 16 else np.int64  # 16-bit keys are sorted in linear time
    by_term = useful[np.argsort(term[useful].astype(narrow), kind="stable")]
    posting_documents, posting_weights = document[by_term], weight[by_term]
    begins = np.concatenate(([0], np.cumsum(np.bincount(term[useful], minlength=len(holders)))))
    own_terms = term[useful]
    own = np.searchsorted(document[useful], np.arange(count + 1))

    unused = np.ones(count, dtype=bool)
    order, filled, next_free, seed = [], 0, 0, -1
    scores = np.zeros(count)
    while len(order) < count:
        best = -1
        if seed >= 0:
            best = int(np.argmax(scores))
            if scores[best] <= 0:
                best = -1
        if best < 0:
            while not unused[next_free]:
                next_free += 1
            best = next_free
        order.append(best)
        unused[best], scores[best] = False, 0
        filled += int(lengths[best])
        if seed < 0 or filled >= SEQUENCE_TOKENS:
            filled %= SEQUENCE_TOKENS
            seed = best if filled else -1
            if filled:
                spans = [slice(begins[t], begins[t + 1]) for t in own_terms[own[seed] : own[seed + 1]]]
                scores = by_common_terms[seed].astype(np.float64)
                if spans:
                    scores += np.bincount(np.concatenate([posting_documents[s] for s in spans]), np.concatenate([posting_weights[s] for s in spans]), count)
                scores *= unused
    return np.array(order)


def _cut_into_sequences(lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut documents laid end to end: (document, start, length, sequence, offset) of each piece.

    All sequences are full; the tail is cut into sequences of falling powers of two, which
    need no padding either.
    """
    total = int(lengths.sum())
    full = np.arange(0, total - total % SEQUENCE_TOKENS + 1, SEQUENCE_TOKENS)
    tail = [1 << bit for bit in range(SEQUENCE_TOKENS.bit_length() - 2, -1, -1) if total % SEQUENCE_TOKENS >> bit & 1]
    sequences = np.concatenate((full, full[-1] + np.cumsum(tail, dtype=np.int64)))
    documents = np.concatenate(([0], np.cumsum(lengths)))
    cuts = np.union1d(sequences, documents)
    begin, end = cuts[:-1], cuts[1:]
    document = np.searchsorted(documents, begin, side="right") - 1
    sequence = np.searchsorted(sequences, begin, side="right") - 1
    return document, begin - documents[document], end - begin, sequence, begin - sequences[sequence]


def _tokenize(tokenizer_file: str, width: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                tokens = [np.append(np.frombuffer(t, "<u4"), SEPARATOR).astype(width).tobytes() for t in known(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(tokens, pa.binary())], ["id", "tokens"])

    return tokenize


def _joined(tokens: list[bytes], width: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of some documents, and the length of each."""
    joined = np.frombuffer(b"".join(tokens), width)
    return joined, np.array([len(t) for t in tokens], dtype=np.int64) // joined.itemsize


def _count_terms(width: str, terms: int):
    """For each task: the terms in its documents, with the documents that hold them and their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, occurrences = np.zeros(terms, np.int64), np.zeros(terms, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                _, term, frequency = _distinct_terms(*_joined(batch.column("tokens").slice(at, 256).to_pylist(), width))
                holders += np.bincount(term, minlength=terms)
                occurrences += np.bincount(term, frequency, terms).astype(np.int64)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(holders[held]), pa.array(occurrences[held])], ["term", "holders", "occurrences"])

    return count


def _corpus(tokens: DataFrame, width: str, terms: int) -> Corpus:
    rows = tokens.select("tokens").mapInArrow(_count_terms(width, terms), "term bigint, holders bigint, occurrences bigint") \
        .groupBy("term").agg(F.sum("holders").alias("holders"), F.sum("occurrences").alias("occurrences")).toArrow()  # one row per term of the vocabulary
    holders = np.zeros(terms, np.int64)
    holders[rows.column("term").to_numpy()] = rows.column("holders").to_numpy()
    return Corpus(holders, int(rows.column("occurrences").to_numpy().sum()))


def _add_telling_terms(width: str, corpus: Corpus):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                terms, counts = telling_terms(*_joined(part.column("tokens").to_pylist(), width), corpus)
                yield pa.RecordBatch.from_arrays([*part.columns, list_array(terms.astype(np.int32), counts, pa.int32())], [*part.schema.names, "terms"])

    return add


def _pack(width: str, corpus: Corpus):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 36

        def shard(ids: list, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            tokens, lengths = _joined(texts, width)
            order = related_order(tokens, lengths, corpus)
            document, start, length, sequence, offset = _cut_into_sequences(lengths[order])
            document = order[document]
            begins, tokens = np.cumsum(lengths) - lengths, tokens.astype("<u4")
            pieces = [tokens[s : s + n].tobytes() for s, n in zip((begins[document] + start).tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids).take(pa.array(document)), pa.array(start), pa.array(length), pa.array(pieces, pa.binary()),
                 pa.array(lengths[document]), pa.array(sequence + next_sequence), pa.array(offset)],
                ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
            next_sequence += int(sequence[-1]) + 1

        ids, texts, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                new = part.column("tokens").to_pylist()
                ids.append(part.column("id"))
                texts += new
                size += sum(map(len, new)) // np.dtype(width).itemsize
                if size >= SHARD_TOKENS or len(texts) >= SHARD_DOCUMENTS:
                    yield from shard(ids, texts)
                    ids, texts, size = [], [], 0
        if texts:
            yield from shard(ids, texts)

    return pack


def pack_sequences(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a training sequence of 1024 tokens.

    ``start`` and ``length`` are the piece's place in its document's tokens, ``tokens`` the
    ids as packed little-endian unsigned 32-bit integers, ``doc_tokens`` the document's
    length with its closing separator, ``sequence_id`` and ``offset`` its place in the
    sequences.  Every token lies in exactly one piece and no sequence has gaps; the few
    sequences that aren't full have a power of two of tokens.

    A seed document's sequence is filled up with its nearest unused neighbours by BM25 over
    token ids.  Term rarity and mean length are those of all documents.  Documents are first
    sorted by their most telling terms, so that related ones lie together wherever they were
    read, and then indexed in shards of about two million tokens; a seed is compared with its
    whole shard, by all its terms.  A task holds one shard at a time.  Related documents
    whose telling terms differ can lie in different shards and then don't meet.
    ``tokenizer_file`` must be readable on every machine.

    A null or empty text is packed as its separator alone.  Ids are carried along as they
    are, null or repeated ones too.  Other columns are ignored.
    """
    from tokenizers import Tokenizer

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    terms = max(Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True).values()) + 1
    width = "<u2" if terms <= 1 << 16 else "<u4"
    tokens = checkpointed(texts.mapInArrow(_tokenize(tokenizer_file, width), f"id {kind}, tokens binary").withColumn("place", F.monotonically_increasing_id()))
    corpus = _corpus(tokens, width, terms)
    # The place divides documents with the same terms, however many there are.
    ordered = tokens.mapInArrow(_add_telling_terms(width, corpus), f"id {kind}, tokens binary, place bigint, terms array<int>") \
        .repartitionByRange("terms", "place").sortWithinPartitions("terms", "place").select("id", "tokens")
    return ordered.mapInArrow(_pack(width, corpus), f"id {kind}, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint") \
        .withColumnRenamed("id", id_column)
