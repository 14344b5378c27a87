"""Finding benchmark items in a corpus, paraphrases included.

Passages and items are TF-IDF vectors over the items' words, with document frequencies
counted over the whole corpus. A randomised singular value decomposition of all passages,
computed by Spark from what each two words have in common, gives a latent space in which a
passage stays close to an item though words were exchanged. Every window of every text is compared with the items of its
length by cosine; a candidate counts as a leak when the longest common subsequence of words
covers nearly the whole item, or, for a paraphrase, a good part of it and of its answer.
Word-for-word copies are looked up directly, so they are found however short the item is.

The items are the query set. They are sent to the tasks, where every text is read once and
its windows meet them ``ITEMS_AT_ONCE`` at a time, so memory doesn't grow with their number. A long item without an answer of its own is judged by the
subsequence alone, a short one by its last words too. Items without words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import frozen, in_slices, keyed_texts, words_in

#: Lower-cases ASCII letters and turns other ASCII characters than letters and digits into spaces.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() and not chr(c).isupper() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))
ITEMS_AT_ONCE = 2_000
#: Bytes of text whose words are looked up at once.
SLICE_BYTES = 8 << 20
RANK, SPARE = 48, 16
#: Words of a passage, how many words are taken apart at once, and how many pairs of words a task holds.
PASSAGE, WORDS_AT_ONCE, PAIRS_AT_ONCE = 32, 1 << 20, 1 << 23
#: First words of the pairs in a block.
BLOCK = 256
SHORTEST_WINDOW = 8
#: Copies are looked up by so many of their first words.
FIRST_WORDS = 8
COPY_SHARE, PARAPHRASE_SHARE, ANSWER_SHARE, ANSWER_WORDS = 0.9, 0.6, 0.8, 5
#: An item of so many words is told by its words in order alone.
TELLING_WORDS = 16
MIN_COSINE = 0.75


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, ASCII letters in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(PLAIN).split()


@dataclass
class Items:
    """Benchmark items in numbers: the places of their words among all items' words."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    places: dict[bytes, int]

    def numbers(self, text: str) -> np.ndarray:
        """Place of every word of a text, -1 for words that no item has."""
        found = words_of(text)
        return np.fromiter(map(self.places.get, found, repeat(-1)), np.int64, len(found))

    def numbers_of_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The numbers of every text, looked up at once."""
        row, words = words_in(texts, PLAIN)
        found = pc.fill_null(pc.index_in(words, value_set=pa.array(list(self.places), pa.binary())), -1).to_numpy().astype(np.int64)
        return np.split(found, np.searchsorted(row, np.arange(1, len(texts)))) if len(texts) else []


def _read_items(rows: list) -> Items:
    words = [words_of(r.text or "") for r in rows]
    answers = [words_of(r.answer or "") or (w[-ANSWER_WORDS:] if len(w) < TELLING_WORDS else []) for r, w in zip(rows, words, strict=True)]
    places = {w: i for i, w in enumerate(sorted({w for part in words + answers for w in part}))}
    number = lambda parts: [np.array([places[w] for w in part], dtype=np.int64) for part in parts]
    return Items([r.id for r in rows], number(words), number(answers), places)


def _document_frequency(texts: DataFrame, items: Items) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(items.places), np.int64)
        for batch in in_slices(batches, "text", SLICE_BYTES):
            texts = items.numbers_of_all(batch.column("text"))
            numbers, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            held = pc.unique(pa.array((text * len(total) + numbers)[numbers >= 0])).to_numpy()
            total += np.bincount(held % len(total), minlength=len(total))
        word = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(total[word])], names=["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = np.zeros(len(items.places), dtype=np.int64)
    for row in counts.collect():  # one row per word of the items
        found[row.word] = row.n
    return found


def _summed(pairs: list[np.ndarray], weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, in order, with the sum of its weights."""
    table = pa.table({"pair": np.concatenate(pairs), "weight": np.concatenate(weights)})
    table = table.group_by("pair", use_threads=False).aggregate([("weight", "sum")]).sort_by("pair")
    return table.column("pair").to_numpy(), table.column("weight_sum").to_numpy()


def _word_pairs(texts: list[np.ndarray], idf: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """What each two words have in common in the passages of some texts, given by the places of their words.

    That is the sum, over passages, of the products of both words' entries in the passage's unit
    TF-IDF vector: the upper triangle of the normal matrix ``A'A``. A pair is one number, the
    first word's place times the number of words plus the second one's. It comes once per passage.
    """
    sizes = np.array([len(numbers) for numbers in texts])
    passages, words = -(-sizes // PASSAGE), np.concatenate(texts)
    passage = (np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // PASSAGE + np.repeat(np.cumsum(passages) - passages, sizes)
    known = words >= 0
    entries, n = np.unique(passage[known] * len(idf) + words[known], return_counts=True)
    passage, word = np.divmod(entries, len(idf))
    value = n * idf[word]
    value /= np.sqrt(np.bincount(passage, value * value))[passage]
    # Entries of a passage follow each other, so its pairs are found by moving all entries along.
    pairs, weights = [], []
    for apart in range(max(1, min(PASSAGE, len(passage)))):
        one = np.flatnonzero(passage[apart:] == passage[: len(passage) - apart])
        pairs.append(word[one] * len(idf) + word[one + apart])
        weights.append(value[one] * value[one + apart])
    return pairs, weights


def _in_blocks(pairs: np.ndarray, weights: np.ndarray, words: int) -> pa.Table:
    """Pairs in order as one row per block of first words."""
    first, second = np.divmod(pairs, words)
    starts = np.searchsorted(first, np.arange(0, words + BLOCK, BLOCK)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(starts, pa.array(values)) for values in (first.astype(np.int32), second.astype(np.int32), weights.astype(np.float32))]
    return pa.table([pa.array(range(len(starts) - 1), pa.int32()), *lists], names=["block", "first", "second", "weight"])


def word_products(texts: DataFrame, items: Items, idf: np.ndarray) -> DataFrame:
    """What each two of the items' words have in common in all passages, both ways round.

    The lists ``first``, ``second`` and ``weight`` hold the entries of a block of first words, of
    which there can be several rows. The table is bounded by the square of the items' words.
    """
    schema, size = "block int, first array<int>, second array<int>, weight array<float>", len(idf)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        waiting, held = [], 0
        for batch in in_slices(batches, "text", SLICE_BYTES):
            for numbers in items.numbers_of_all(batch.column("text")):
                for start in range(0, len(numbers), WORDS_AT_ONCE):
                    waiting.append(numbers[start : start + WORDS_AT_ONCE])
                    held += len(waiting[-1])
                    if held >= WORDS_AT_ONCE:
                        yield waiting
                        waiting, held = [], 0
        if waiting:
            yield waiting

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if size * size <= 2 * PAIRS_AT_ONCE:  # a sum for every pair takes no more room than so many pairs found
            sums = np.zeros(size * size)
            for chunk in chunks(batches):
                for pairs, weights in zip(*_word_pairs(chunk, idf), strict=True):
                    np.add.at(sums, pairs, weights)
            pairs = np.flatnonzero(sums)
            yield from _in_blocks(pairs, sums[pairs], size).to_batches()
            return
        total = None
        for chunk in chunks(batches):
            found = _summed(*_word_pairs(chunk, idf))
            total = _summed(*zip(total, found, strict=True)) if total else found
            if len(total[0]) >= PAIRS_AT_ONCE:
                yield from _in_blocks(*total, size).to_batches()
                total = None
        if total:
            yield from _in_blocks(*total, size).to_batches()

    def add_up(parts: pa.Table) -> pa.Table:
        first, second, weight = (parts.column(name).combine_chunks().flatten().to_numpy() for name in ("first", "second", "weight"))
        pairs, sums = _summed([first.astype(np.int64) * size + second], [weight.astype(np.float64)])
        first, second = np.divmod(pairs, size)
        apart = first != second
        return _in_blocks(*_summed([pairs, second[apart] * size + first[apart]], [sums, sums[apart]]), size)

    return texts.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add_up, schema)


def _normal_product(passages: list[np.ndarray], idf: np.ndarray, start: np.ndarray) -> np.ndarray:
    """``A' (A start)`` for the matrix ``A`` of unit TF-IDF vectors of the passages."""
    out = np.zeros_like(start)
    for passage in passages:
        words, n = np.unique(passage, return_counts=True)
        vector = n * idf[words]
        vector /= max(np.linalg.norm(vector), 1e-12)
        out[words] += np.outer(vector, vector @ start[words])
    return out


def latent_space(texts: DataFrame, items: Items, idf: np.ndarray, rank: int = RANK, rounds: int = 3) -> np.ndarray:
    """The leading right singular vectors over the roots of their singular values, one row per word.

    All texts are read once, for their :func:`word_products`. A randomised range finder then
    multiplies these with a thin matrix in each round; all entries of a word are in one task,
    which gives the word's row of the product. The items count as much as the passages do
    together. Dividing by the roots keeps the most frequent words from making all passages
    alike.
    """
    width = min(rank + SPARE, len(idf))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(idf), width)))[0]
    common = frozen(word_products(texts, items, idf).repartition("block"))
    own = [w for w in items.words if len(w)]
    # Every passage has a vector of unit length, so the diagonal adds up to their number.
    diagonal = F.filter(F.arrays_zip("first", "second", "weight"), lambda e: e["first"] == e["second"])
    passages = common.select(F.explode(diagonal).alias("e")).agg(F.sum("e.weight")).first()[0] or 1.0

    for _ in range(rounds):

        def multiply(batches: Iterator[pa.RecordBatch], start: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total, seen = np.zeros_like(start), np.zeros(len(start), bool)
            for batch in batches:
                first, second, weight = (batch.column(name).flatten().to_numpy() for name in ("first", "second", "weight"))
                begins = np.flatnonzero(np.diff(first, prepend=-1))
                for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(first)], strict=False):
                    total[first[begin]] += weight[begin:end] @ start[second[begin:end]]
                seen[first] = True
            word = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(word, pa.int64()), pa.array([row.tobytes() for row in total[word]], pa.binary())], names=["word", "row"])

        summed = np.zeros_like(basis)
        for row in common.mapInArrow(multiply, "word long, row binary").collect():  # a matrix of the items' words by the rank
            summed[row["word"]] = np.frombuffer(row["row"], np.float64)
        product = _normal_product(own, idf, basis) + summed * (len(own) / passages)
        previous, (basis, _) = basis, np.linalg.qr(product)
    left, squares, _ = np.linalg.svd(previous.T @ product)
    strong = np.flatnonzero(squares > 1e-9 * squares[0])[:rank]
    return (previous @ left[:, strong] / squares[strong] ** 0.25).astype(np.float32)


def word_positions(words: np.ndarray) -> dict[int, int]:
    """Where each word stands, as bits of one number."""
    where: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    return where


def common_subsequence(where: dict[int, int], size: int, other: list[int]) -> int:
    """Length of the longest common subsequence of ``size`` words, given by their positions, and other ones."""
    full = row = (1 << size) - 1
    for word in other:
        if match := row & where.get(word, 0):
            row = (row + match | row - match) & full
    return size - row.bit_count()


def _hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` words in a row."""
    count = max(0, len(numbers) - size + 1)
    found = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        found *= np.uint64(0x9E3779B97F4A7C15)
        found += numbers[i : i + count].view(np.uint64)
    return found


def copy_search(parts: list[np.ndarray]):
    """A function from the words of some texts to the places in ``parts`` of those that each holds word for word."""
    whole: dict[bytes, list[int]] = {}
    sizes: dict[bytes, set[int]] = {}
    hashes: dict[int, set[int]] = {}
    for i, words in enumerate(parts):
        if len(words):
            first = words[:FIRST_WORDS]
            whole.setdefault(words.tobytes(), []).append(i)
            sizes.setdefault(first.tobytes(), set()).add(len(words))
            hashes.setdefault(len(first), set()).add(int(_hashes(first, len(first))[0]))
    wanted = {size: np.array(sorted(own), dtype=np.uint64) for size, own in hashes.items()}

    def copies(texts: list[np.ndarray]) -> list[set[int]]:
        found: list[set[int]] = [set() for _ in texts]
        numbers, ends = np.concatenate(texts), np.cumsum([len(text) for text in texts])
        for first, own in wanted.items():
            here = _hashes(numbers, first)
            near = np.flatnonzero(own[np.minimum(np.searchsorted(own, here), len(own) - 1)] == here)
            for at, text in zip(near.tolist(), np.searchsorted(ends, near, "right").tolist(), strict=True):
                for size in sizes.get(numbers[at : at + first].tobytes(), ()):
                    if at + size <= ends[text]:
                        found[text].update(whole.get(numbers[at : at + size].tobytes(), ()))
        return found

    return copies


def _search(items: Items, space: np.ndarray, idf: np.ndarray, min_cosine: float, at_once: int):
    """A function from a text to its leaks ``(item, cosine, share, kind)``.

    It also takes the numbers of the text's words, with the items that the text holds word for word.
    """
    weighted = space * idf[:, None].astype(np.float32)
    # Window lengths grow by the root of two, so one is within a fifth of each longer item's length.
    steps = np.round(2 * np.log2([max(len(words), SHORTEST_WINDOW) / SHORTEST_WINDOW for words in items.words]))
    sizes = np.round(SHORTEST_WINDOW * 2 ** (steps / 2)).astype(int)
    groups, longest = [], int(sizes.max())
    for size in np.unique(sizes).tolist():
        own = np.array([i for i in np.flatnonzero(sizes == size) if len(items.words[i])], dtype=np.int64)
        for members in (own[i : i + at_once] for i in range(0, len(own), at_once)):
            vectors = np.stack([weighted[items.words[i]].sum(axis=0) for i in members])
            groups.append((size, members, (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).T))

    positions = [(word_positions(words), len(words)) for words in items.words]
    answers = [(word_positions(words), len(words)) for words in items.answers]
    distinct = [frozenset(where) for where, _ in positions]
    copies = copy_search(items.words)

    def judged(numbers: list[int], item: int, start: int, size: int) -> tuple[float, str] | None:
        region = numbers[max(0, start - size // 2) : start + size + size // 2]
        (where, length), own = positions[item], distinct[item]
        # No subsequence is longer than the item without its words that are missing here.
        if (len(own.intersection(region)) + length - len(own)) / length < PARAPHRASE_SHARE:
            return None
        share = common_subsequence(where, length, region) / length
        if share >= COPY_SHARE:
            return share, "copy"
        if share >= PARAPHRASE_SHARE and common_subsequence(*answers[item], region) >= ANSWER_SHARE * answers[item][1]:
            return share, "paraphrase"
        return None

    def leaks(text: str | np.ndarray, copied: set[int] | None = None) -> list[tuple[int, float, float, str]]:
        numbers = items.numbers(text) if isinstance(text, str) else text
        copied = copies([numbers])[0] if copied is None else copied
        best, listed = {item: (1.0, 1.0, "copy") for item in copied}, numbers.tolist()
        for part in range(0, len(numbers), 1 << 16):  # long texts in pieces that overlap by the longest window
            piece = numbers[part : part + (1 << 16) + longest]
            known = piece >= 0
            before = np.concatenate(([0], np.cumsum(known)))  # only words of the items have a vector
            sums = np.zeros((before[-1] + 1, weighted.shape[1]), dtype=np.float32)
            np.cumsum(weighted.take(piece[known], axis=0), axis=0, out=sums[1:])
            for size, members, vectors in groups:
                step = size // 3
                starts = np.arange(0, max(1, len(piece) - size + step), step)
                ends = np.minimum(starts + size, len(piece))  # a window may end after the text
                windows = sums.take(before[ends], axis=0) - sums.take(before[starts], axis=0)
                length = np.sqrt(np.einsum("ij,ij->i", windows, windows))[:, None]
                product = windows @ vectors
                near = np.flatnonzero(product >= np.maximum(min_cosine * length, 1e-6))
                for at, column in zip(*(places.tolist() for places in np.divmod(near, len(members))), strict=True):
                    item, value = int(members[column]), float(product[at, column] / length[at, 0])
                    if (item not in best or best[item][1] < 1) and (found := judged(listed, item, part + at * step, size)):
                        if item not in best or found[0] > best[item][1]:
                            best[item] = (value, *found)
        return [(item, *found) for item, found in sorted(best.items())]

    return leaks


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    min_cosine: float = MIN_COSINE,
    items_at_once: int = ITEMS_AT_ONCE,
) -> DataFrame:
    """One row per document and item found in it: ``id``, ``item_id``, ``cosine``, ``share`` of the item's words, ``kind``."""
    texts = keyed_texts(docs, id_col, text_col)
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"), answer.alias("answer")).orderBy("id", "text").collect()
    id_type, item_type = dict(texts.dtypes)["id"], dict(benchmark.dtypes)[item_col]
    schema = f"id {id_type}, item_id {item_type}, cosine double, share double, kind string"
    total, items = texts.count(), _read_items(rows)
    if not items.places or not total:
        return docs.sparkSession.createDataFrame([], schema)
    idf = np.log((1 + total) / (1 + _document_frequency(texts, items))) + 1e-3
    space = latent_space(texts, items, idf)
    return texts.mapInArrow(_leak_rows(items, space, idf, min_cosine, items_at_once), schema)


def _leak_rows(items: Items, space: np.ndarray, idf: np.ndarray, min_cosine: float, at_once: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, copies, item_ids = _search(items, space, idf, min_cosine, at_once), copy_search(items.words), pa.array(items.ids)
        for batch in in_slices(batches, "text", SLICE_BYTES):
            texts = items.numbers_of_all(batch.column("text"))
            found = [(row, *leak) for row, known in enumerate(zip(texts, copies(texts), strict=True)) for leak in search(*known)]
            rows, item, cosine, share, kind = zip(*found, strict=True) if found else [[]] * 5
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), item_ids.take(pa.array(item, pa.int64()))]
            columns += [pa.array(cosine, pa.float64()), pa.array(share, pa.float64()), pa.array(kind, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "item_id", "cosine", "share", "kind"])

    return run


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those in which an item of the benchmark was found; rows without an id stay."""
    leaked = find_leaks(docs, benchmark, id_col, text_col, **options).select("id").distinct()
    return docs.join(leaked, docs[id_col] == leaked["id"], "left_anti")
