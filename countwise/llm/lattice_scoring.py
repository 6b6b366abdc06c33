"""Score texts by their likelihood, summed over all ways to spell them in subwords.

An existing subword vocabulary gives each piece a probability. A word's likelihood
is the sum over all its segmentations, found by a forward recursion over its bytes in
log space; a text is its words and an end mark, so its marginal likelihood is their
product. Spark counts the words of the training documents, and a counted word gets its
own probability (absolute discounting) with the segmentations as fallback:

    P(word) = max(count - D, 0) / N + D * V / N * P(segmentations of word)

Words that make up at least one in 2**21 training tokens, so at most 2**21 of them,
are sent to every task. All others meet their counts in a shuffle join.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import repeats
from countwise.llm import text_arrays as ta
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
FREQUENT_SHARE = 2.0**-21
DISCOUNT = 0.75
END = np.uint64(0x5BF03635E1F5A2C9)  # stands for the end of a text among word hashes
MERGE_AT = 1_000_000  # counted words a task holds before it merges them

_WORD_START = "▁"  # how sentencepiece vocabularies mark a word's first piece


@dataclass(frozen=True)
class Pieces:
    """Hashes of the pieces that may open a word and of those inside it, sorted, with
    log10 probabilities. `bare` opens a word with no bytes, `byte` stands for any byte."""

    opening: tuple[np.ndarray, np.ndarray]
    inner: tuple[np.ndarray, np.ndarray]
    longest: int
    bare: float
    byte: float
    end: float


def read_pieces(path: str) -> Pieces:
    """Read a sentencepiece vocabulary. Its merge-based scores are ranks, which count
    as frequency ranks: probabilities fall as 1 / (rank + 30)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    score = np.array([model.get_score(i) for i in ids])
    rank = np.argsort(np.argsort(-score, kind="stable"), kind="stable")
    weight = 1.0 / (rank + 30.0)
    spare = weight.sum() / 100  # shared by the end mark and bytes outside the vocabulary
    log = np.log10(weight / (weight.sum() + 2 * spare))
    end = float(np.log10(spare / (weight.sum() + 2 * spare)))
    opening: dict[bytes, float] = {}
    inner: dict[bytes, float] = {}
    for i, p in zip(ids, log, strict=True):
        piece = model.id_to_piece(i)
        if _WORD_START in piece[1:]:
            continue
        first = piece.startswith(_WORD_START)
        (opening if first else inner)[piece.lstrip(_WORD_START).encode()] = float(p)
    bare = opening.pop(b"", end)
    return Pieces(
        _hashed(opening), _hashed(inner), max(map(len, [*opening, *inner])), bare,
        end - float(np.log10(256)), end,
    )


def _hashed(pieces: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray]:
    keys = list(pieces)
    ends = np.cumsum([len(k) for k in keys])
    codes = ta.byte_codes(np.frombuffer(b"".join(keys), np.uint8))
    names = ta.range_hash(ta.prefix_hash(codes), ends - [len(k) for k in keys], ends)
    order = np.argsort(names)
    return names[order], np.array(list(pieces.values()))[order]


def _look_up(
    table: tuple[np.ndarray, np.ndarray], names: np.ndarray, missing: float
) -> np.ndarray:
    keys, values = table
    at = np.minimum(np.searchsorted(keys, names), len(keys) - 1)
    return np.where(keys[at] == names, values[at], missing)


LONG_WORD = 200  # bytes; longer words are scored one by one
_STEPS = 1 << 14


def _long_word(prefix: np.ndarray, start: int, end: int, pieces: Pieces) -> float:
    """log10 of the summed probability of all segmentations of one word, whatever its length.

    The pieces that end at each byte are looked up for thousands of bytes at once, so that the
    recursion itself is one small product a byte. It works on probabilities that are scaled up
    now and then, as those of a long word are too small for a float."""
    reach = pieces.longest
    recent, scale = np.zeros(reach), pieces.bare  # probabilities of the last places, newest first
    recent[0] = 1.0
    for low in range(start, end, _STEPS):
        stop = np.arange(low, min(low + _STEPS, end)) + 1
        chance = np.zeros((len(stop), reach))
        for back in range(1, reach + 1):
            at = np.maximum(stop - back, start)
            p = _look_up(pieces.inner, ta.range_hash(prefix, at, stop), -np.inf)
            chance[:, back - 1] = np.where(stop - back >= start, 10.0**p, 0.0)
        chance[:, 0] += 10.0**pieces.byte
        # A piece that opens the word takes the place of the bare start.
        opens = np.flatnonzero(stop - start <= reach)
        p = _look_up(pieces.opening, ta.range_hash(prefix, np.full(len(opens), start), stop[opens]), -np.inf)
        chance[opens, (stop - start)[opens] - 1] += 10.0 ** (p - pieces.bare)
        forward = np.concatenate([recent[::-1], np.zeros(len(stop))])
        chance = chance[:, ::-1]
        for i in range(len(stop)):
            forward[i + reach] = forward[i : i + reach] @ chance[i]
            if i % 8 == 7:
                largest = forward[i + 1 : i + reach + 1].max()
                forward[i + 1 : i + reach + 1] /= largest
                scale += np.log10(largest)
        recent = forward[-reach:][::-1].copy()
    return float(np.log10(recent[0]) + scale)


def word_likelihoods(
    prefix: np.ndarray, start: np.ndarray, end: np.ndarray, pieces: Pieces
) -> np.ndarray:
    """log10 of the summed probability of all segmentations of each word.

    `forward[i]` covers the first i bytes; the recursion runs over all words at once,
    longest first, so that those still open are always a leading part."""
    long = end - start > LONG_WORD
    if long.any():
        out = np.empty(len(start))
        out[long] = [_long_word(prefix, a, b, pieces) for a, b in zip(start[long], end[long], strict=True)]
        out[~long] = word_likelihoods(prefix, start[~long], end[~long], pieces)
        return out
    order = np.argsort(start - end, kind="stable")
    start, length = start[order], (end - start)[order]
    out = np.full(len(start), -np.inf)
    scale = np.log(10.0)
    ring = [np.full(len(start), pieces.bare * scale)]  # the last `longest` columns
    for i in range(1, int(length[0]) + 1 if len(length) else 0):
        n = int(np.searchsorted(-length, -i, "right"))
        begin, stop = start[:n], start[:n] + i
        total = ring[-1][:n] + pieces.byte * scale
        for back in range(1, min(i, pieces.longest) + 1):
            p = _look_up(pieces.inner, ta.range_hash(prefix, stop - back, stop), -np.inf)
            some = np.flatnonzero(p > -np.inf)
            total[some] = np.logaddexp(total[some], ring[-back][some] + p[some] * scale)
        if i <= pieces.longest:
            p = _look_up(pieces.opening, ta.range_hash(prefix, begin, stop), -np.inf)
            total = np.logaddexp(total, p * scale)
        ring = [*ring[-(pieces.longest - 1) :], total]
        done = length[:n] == i
        out[:n][done] = total[done] / scale
    back = np.empty_like(out)
    back[order] = out
    return back


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    names, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(names)
    head = np.flatnonzero(ta.run_starts(names[order]))
    return names[order][head], np.add.reduceat(counts[order], head) if len(head) else counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of a task, merged as they come and sent when they get many."""

    def rows(names: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(names.view(np.int64)), pa.array(counts)], names=["word", "c"]
        )

    held, pending = [], 0
    for batch, data, bounds in ta.slices(batches):
        start, end, _ = ta.words(data, bounds)
        names, counts = np.unique(ta.word_hashes(data, start, end, True), return_counts=True)
        names, counts = np.append(names, END), np.append(counts, batch.num_rows)
        held.append((names, counts.astype(np.int64)))
        pending += len(names)
        if pending > MERGE_AT:
            held = [_merged(held)]
            pending = len(held[0][0])
            if pending > MERGE_AT // 2:
                yield rows(*held[0])
                held, pending = [], 0
    if held:
        yield rows(*_merged(held))


@dataclass(frozen=True)
class Frequent:
    """Counts of the frequent words, by sorted hash, and of all training tokens."""

    names: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int


_SCORED = (
    "word long, doc long, part int, times int, spelled float, copies int, tokens long, "
    "known long, base double, score double"
)


def _score_words(
    pieces: Pieces, frequent: Callable[[], Frequent]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row per document with the sums of its frequent words, and a row for each of
    its other words, which still lack their counts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = frequent()
        seen, spelled = np.zeros(0, np.uint64), np.zeros(0, np.float32)
        for batch, data, bounds in ta.slices(batches):
            start, end, ranges = ta.words(data, bounds)
            prefix = ta.prefix_hash(ta.byte_codes(data, True))
            names = ta.range_hash(prefix, start, end)
            unique, first, inverse = np.unique(names, return_index=True, return_inverse=True)
            new = np.flatnonzero(~np.isin(unique, seen, assume_unique=True))
            value = word_likelihoods(prefix, start[first[new]], end[first[new]], pieces)
            if len(seen) > MERGE_AT:
                keep = np.isin(seen, unique, assume_unique=True)
                seen, spelled = seen[keep], spelled[keep]
            seen, spelled = np.append(seen, unique[new]), np.append(spelled, value.astype(np.float32))
            order = np.argsort(seen)
            seen, spelled = seen[order], spelled[order]
            spell = spelled[np.searchsorted(seen, unique)].astype(float)

            at = np.minimum(np.searchsorted(model.names, unique), len(model.names) - 1)
            c = np.where(model.names[at] == unique, model.counts[at], 0) if len(model.names) else 0 * unique.astype(np.int64)
            base, score = np.log10(c + 1.0), _log_probability(c, spell, model)
            docs = len(ranges) - 1
            row = ta.owners(ranges)
            common = c[inverse] > 0
            sums = [
                np.bincount(row[common], w, docs)
                for w in (None, base[inverse[common]], score[inverse[common]])
            ]
            ends = int(model.counts[model.names == END].sum())
            sums[0] = sums[0] + (ends > 0)
            sums[1] = sums[1] + np.log10(ends + 1.0)
            sums[2] = sums[2] + _log_probability(np.array([ends]), np.array([pieces.end]), model)
            rare = np.flatnonzero(~common)
            key = row[rare].astype(np.int64) * len(unique) + inverse[rare]
            key, times = np.unique(key, return_counts=True)
            word = key % max(1, len(unique))
            owner = np.concatenate([np.arange(docs), key // max(1, len(unique))])
            doc = batch.column(0).to_numpy(zero_copy_only=False)
            part = batch.column(1).to_numpy(zero_copy_only=False)
            spread = ta.mix(doc.view(np.uint64) + part.astype(np.uint64))

            def column(own: np.ndarray, others: np.ndarray | int, kind: type) -> pa.Array:
                others = np.broadcast_to(np.asarray(others), len(key))
                return pa.array(np.concatenate([own, others]).astype(kind))

            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([spread, unique[word]]).view(np.int64)),
                    pa.array(doc[owner]), pa.array(part[owner]),
                    column(np.zeros(docs), times, np.int32),
                    column(np.zeros(docs), spell[word], np.float32),
                    column(np.ones(docs), 0, np.int32),
                    column(np.diff(ranges) + 1, 0, np.int64),
                    column(sums[0], 0, np.int64), column(sums[1], 0, float),
                    column(sums[2], 0, float),
                ],
                names=[field.split()[0] for field in _SCORED.split(", ")],
            )

    return rows


def _log_probability(c: np.ndarray, spelled: np.ndarray, model: Frequent) -> np.ndarray:
    n = max(1, model.tokens)
    fallback = DISCOUNT * model.distinct / n if model.tokens else 1.0
    own = np.maximum(c - DISCOUNT, 0) / n
    with np.errstate(divide="ignore"):
        return np.logaddexp2(np.log2(own), np.log2(fallback) + spelled / np.log10(2.0)) * np.log10(2.0)


def score_likelihood(
    docs: DataFrame,
    training: Column,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Marginal log10 likelihood of every text under a model of the `training` rows.

    Words are split at white space and A-Z count as a-z. Returns a row per input row:
    the id, n_tokens (words and the end), n_known (tokens met in training),
    train_tokens, base_score (add-one unigram model) and score. A null or blank text
    has just its end. Without training rows only the vocabulary counts.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    keyed = repeats.keyed(docs, id_col, text_col)
    counts = (
        repeats.keyed(docs.where(training), id_col, text_col)
        .mapInArrow(_count_words, "word long, c long")
        .groupBy("word")
        .agg(F.sum("c").alias("c"))
        .checkpoint()
    )
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    at_least = max(1, int(total.n * FREQUENT_SHARE) + 1)
    frequent = F.col("c") >= at_least
    found = counts.where(frequent | (F.col("word") == int(END.view(np.int64)))).toArrow()
    names = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    shared = spark.sparkContext.broadcast(
        Frequent(names[order], found["c"].to_numpy()[order], total.n, total.v)
    )
    scored = keyed.mapInArrow(
        _score_words(read_pieces(vocabulary), lambda: shared.value), _SCORED
    )
    c = F.coalesce("c", F.lit(0))
    n = max(1, total.n)
    fallback = DISCOUNT * total.v / n if total.n else 1.0
    probability = F.greatest(c - DISCOUNT, F.lit(0.0)) / n + fallback * F.pow(
        F.lit(10.0), F.greatest(F.col("spelled").cast("double"), F.lit(-290.0))
    )
    # Beyond 1e-290 the plain sum underflows, and then only the spelling counts.
    log = F.when(
        (F.col("spelled") < -290) & (c == 0), F.col("spelled") + float(np.log10(fallback))
    ).otherwise(F.log10(probability))
    per_doc = (
        scored.join(counts.where(~frequent), "word", "left")
        .groupBy("doc", "part")
        .agg(
            F.sum("copies").alias("copies"),
            F.sum("tokens").alias("tokens"),
            F.sum(F.col("known") + F.when(c > 0, F.col("times")).otherwise(0)).alias("known"),
            F.sum(F.col("base") + F.col("times") * F.log10(c + 1)).alias("base"),
            F.sum(F.when(F.col("times") > 0, F.col("times") * log).otherwise(F.col("score"))).alias("score"),
        )
    )
    each = F.col("copies")  # rows that repeat id and text were summed up together
    step = float(np.log10(total.n + total.v + 1.0))  # one more kind of token: the unknown
    return per_doc.select(
        F.when(F.col("doc") != repeats.NO_ID, F.col("doc")).alias(id_col),
        (F.col("tokens") / each).cast("long").alias("n_tokens"),
        (F.col("known") / each).cast("long").alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        ((F.col("base") - F.col("tokens") * step) / each).alias("base_score"),
        (F.col("score") / each).alias("score"),
        F.explode(F.sequence(F.lit(1), each.cast("int"))).alias("_copy"),
    ).drop("_copy")


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of `folds` folds by the CRC-32 of its id's text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == fold


def document_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of each document, learnt from six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    held = held_out("doc_id", 7, 2)
    scores = score_likelihood(docs, ~held, vocabulary)
    return scores.select("doc_id", held.alias("held_out"), *scores.columns[1:])
