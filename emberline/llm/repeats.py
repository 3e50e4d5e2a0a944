"""Removal of passages that an earlier document already holds.

A suffix of a document starts at each of its words.  Suffixes are dealt to
groups by a prefix of one or more words: a prefix that holds too many suffixes
for one group is extended by further words until its parts fit.  Each group is
the part of the suffix tree below its prefixes.  Nodes ``width`` words deep with
leaves in several documents are the repeated passages, and every leaf below such
a node that isn't in the node's first document marks ``width`` words.

What is sent between machines is the hash of each suffix's first ``width``
words, its place, and nothing of the text.  Every row sent holds only what belongs
to its group, so that the volume grows in proportion to the words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.components import free_names, stored
from emberline.llm.words import WordCodes, kept_by_worker, mix, window_hashes
from emberline.sources.tables import read_table

NO_ID = np.iinfo(np.int64).max
CHUNK_WORDS = 1 << 18
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PLACES = "places binary, ids binary, checks binary, counts binary"


def _text(value) -> bytes:
    return value.encode() if isinstance(value, str) else b""


def _ids(column: pd.Series) -> np.ndarray:
    return np.array([NO_ID if pd.isna(x) else int(x) for x in column], np.int64)


def _planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on; high bytes that agree then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _by_document(owner: np.ndarray, places: np.ndarray, ids: np.ndarray, checks: np.ndarray) -> tuple[bytes, ...]:
    """``PLACES`` of the documents ``owner``, each with all its places in a row."""
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    counts = np.diff(np.r_[first, len(owner)]).astype(np.uint32)
    return _planes(places.astype(np.uint32)), _planes(ids[owner[first]]), _planes(checks[owner[first]]), _planes(counts)


def _documents_of(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Places, the document of each as a number, and the documents' ids and checks."""
    places, ids, checks, counts = (np.concatenate([_from_planes(raw, kind) for raw in rows[column]]) for column, kind in (
        ("places", np.uint32), ("ids", np.int64), ("checks", np.uint32), ("counts", np.uint32)))
    return places, np.repeat(np.arange(len(ids), dtype=np.int32), counts), ids, checks


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    ends = np.flatnonzero(np.diff(values)) + 1
    return list(zip([0, *ends.tolist()], [*ends.tolist(), len(values)])) if len(values) else []


def _prefix_splits(docs: DataFrame, width: int, groups: int, sample_words: int, total_bytes: int) -> list[np.ndarray]:
    """For each length, the hashed prefixes that hold over a quarter of a group's share of suffixes.

    They come from a sample of about ``sample_words`` words.  They decide only
    where a suffix goes, never whether it is compared.  There are at most
    ``4 * groups`` for each length.
    """
    share = min(1.0, 6.0 * sample_words / max(1, total_bytes))

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = kept_by_worker("codes", WordCodes)
        for batch in batches:
            parts = [cache.of(_text(t).split()) for t in batch["text"]]
            for depth in range(1, width + 1):
                keys, n = np.unique(np.concatenate([window_hashes(p, depth) for p in parts] or [np.empty(0, np.uint64)]),
                                    return_counts=True)
                often = n > 1
                yield pd.DataFrame({"depth": depth, "prefix": keys[often].view(np.int64), "n": n[often]})

    seen = (docs.select("text").sample(share, seed=17).mapInPandas(counts, "depth int, prefix long, n long")
            .groupBy("depth", "prefix").agg(F.sum("n").alias("n")))
    limit = max(2.0, sample_words / (4.0 * groups))
    rows = seen.where(F.col("n") > limit).select("depth", "prefix").toPandas()
    return [np.sort(rows.loc[rows.depth == d, "prefix"].to_numpy(np.int64).view(np.uint64)) for d in range(1, width + 1)]


def _held(keys: np.ndarray, within: np.ndarray) -> np.ndarray:
    if not len(within):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(within, keys), len(within) - 1)
    return within[at] == keys


def _groups_of(codes: np.ndarray, n: int, splits: list[np.ndarray], groups: int) -> np.ndarray:
    """The group of each of the first ``n`` suffixes, by the shortest prefix that isn't split."""
    prefix = mix(codes[:n])
    open_at = np.flatnonzero(_held(prefix, splits[0]))
    for depth in range(2, len(splits) + 1):
        if not len(open_at):
            break
        longer = window_hashes(codes, depth)[open_at]
        prefix[open_at] = longer
        open_at = open_at[_held(longer, splits[depth - 1])]
    return ((prefix >> np.uint64(33)) % np.uint64(groups)).astype(np.int32)


def _suffix_blocks(width: int, groups: int, splits: list[np.ndarray], common: np.ndarray):
    """Documents to one row for each chunk of words and group.

    Seven bytes of a hash are enough, as hashes meet only within a group.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = kept_by_worker("codes", WordCodes)
        held: list[tuple[int, int, np.ndarray]] = []

        def flush() -> pd.DataFrame:
            hashes, places, owner, group = [], [], [], []
            for i, (_, _, codes) in enumerate(held):
                own = window_hashes(codes, width)
                at = np.flatnonzero(~_held(own, common))
                hashes.append(own[at])
                places.append(at.astype(np.uint32))
                owner.append(np.full(len(at), i, np.int32))
                group.append(_groups_of(codes, len(own), splits, groups)[at])
            ids, checks = np.array([i for i, _, _ in held], np.int64), np.array([c for _, c, _ in held], np.uint32)
            order = np.argsort(np.concatenate(group), kind="stable")
            hashed, place, doc, of = (np.concatenate(parts)[order] for parts in (hashes, places, owner, group))
            tails = hashed.view(np.uint8).reshape(-1, 8)[:, :7]
            rows = [(int(of[a]), tails[a:b].tobytes(), *_by_document(doc[a:b], place[a:b], ids, checks)) for a, b in _runs(of)]
            held.clear()
            return pd.DataFrame(rows, columns=["grp", "tails", "places", "ids", "checks", "counts"])

        words = 0
        for batch in batches:
            for doc_id, text in zip(_ids(batch["doc_id"]), batch["text"]):
                raw = _text(text)
                codes = cache.of(raw.split())
                if len(codes) < width:
                    continue
                held.append((doc_id, zlib.crc32(raw), codes))
                words += len(codes)
                if words >= CHUNK_WORDS:
                    yield flush()
                    words = 0
        if held:
            yield flush()
    return blocks


def _repeated_leaves(buckets: int):
    """Leaves of one group that lie below a deep node and outside the node's first document.

    They are sent on in ``buckets`` of documents.
    """
    def leaves(rows: pd.DataFrame) -> pd.DataFrame:
        tails = np.frombuffer(b"".join(rows["tails"]), np.uint8).reshape(-1, 7)
        hashed = np.zeros((len(tails), 8), np.uint8)
        hashed[:, :7] = tails
        hashed = hashed.view(np.uint64).ravel()
        places, owner, ids, checks = _documents_of(rows)
        order = np.argsort(hashed)
        hashed, doc = hashed[order], ids[owner[order]]
        node = np.flatnonzero(np.r_[True, hashed[1:] != hashed[:-1]])
        first = np.repeat(np.minimum.reduceat(doc, node), np.diff(np.r_[node, len(doc)]))
        again = np.sort(order[doc > first])
        bucket = (mix(ids.view(np.uint64) + checks) % np.uint64(buckets)).astype(np.int32)[owner[again]]
        again, bucket = again[np.argsort(bucket, kind="stable")], np.sort(bucket)
        out = [(int(bucket[a]), *_by_document(owner[again[a:b]], places[again[a:b]], ids, checks)) for a, b in _runs(bucket)]
        return pd.DataFrame(out, columns=["bucket", "places", "ids", "checks", "counts"])
    return leaves


def _marks(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a bucket, with its places from all groups."""
    places, owner, ids, checks = _documents_of(rows)
    order = np.lexsort((checks, ids))
    same = np.cumsum(np.r_[False, (np.diff(ids[order]) != 0) | (np.diff(checks[order].astype(np.int64)) != 0)])
    number = np.empty(len(ids), np.int64)
    number[order] = same
    by_document = np.argsort(number[owner], kind="stable")
    places, owner = places[by_document], owner[by_document]
    out = [(int(ids[owner[a]]), int(checks[owner[a]]), np.unique(places[a:b]).tobytes()) for a, b in _runs(number[owner])]
    return pd.DataFrame(out, columns=["repeat_id", "repeat_check", "repeat_places"])


def _common_windows(docs: DataFrame, width: int, common: np.ndarray) -> dict[int, int]:
    """For each passage too frequent for one group, the smallest document that holds it."""
    def least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, found = kept_by_worker("codes", WordCodes), {}
        for batch in batches:
            for doc_id, text in zip(_ids(batch["doc_id"]), batch["text"]):
                own = window_hashes(cache.of(_text(text).split()), width)
                for h in np.unique(own[_held(own, common)]).tolist():
                    found[h] = min(found.get(h, NO_ID), int(doc_id))
        yield pd.DataFrame({"h": np.array(list(found), np.uint64).view(np.int64), "first": np.array(list(found.values()), np.int64)})

    rows = (docs.select("doc_id", "text").mapInPandas(least, "h long, first long")
            .groupBy("h").agg(F.min("first").alias("first")).toPandas())
    return dict(zip(rows["h"].to_numpy(np.int64).view(np.uint64).tolist(), rows["first"].tolist()))


def _cut(raw: bytes, gone: np.ndarray) -> str:
    """The text without the marked words and the white space after them."""
    out, kept_to = [], 0
    for word, drop in zip(WORD.finditer(raw), gone):
        if drop:
            out.append(raw[kept_to:word.start()])
            kept_to = word.end()
            while kept_to < len(raw) and raw[kept_to:kept_to + 1].isspace():
                kept_to += 1
    out.append(raw[kept_to:])
    return b"".join(out).decode()


def remove_repeats(docs: DataFrame, width: int = 13, group_words: int = 1_500_000,
                   sample_words: int = 1_000_000) -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id holds.

    Every run of ``width`` words that also starts in a document with a smaller
    ``doc_id`` is removed, as judged on the texts given.  The result has the
    columns of ``docs`` with the shortened ``text``, and ``n_words`` and
    ``n_removed``.  A null text has no words and stays null; a text with fewer
    than ``width`` words is unchanged; a null ``doc_id`` counts as the largest;
    rows with one ``doc_id`` don't shorten each other.

    A group holds about ``group_words`` suffixes.  A passage of ``width`` words
    that alone exceeds that is reduced to its smallest document before any
    shuffle.
    """
    if names := free_names(docs, ("repeat_id", "repeat_check", "repeat_places")):
        return remove_repeats(docs.withColumnsRenamed(names), width, group_words, sample_words).withColumnsRenamed({new: c for c, new in names.items()})
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, round(total_bytes / 6 / group_words))
    splits = _prefix_splits(docs, width, groups, sample_words, total_bytes) if groups > 1 else [np.empty(0, np.uint64)] * width
    common = splits[-1]
    firsts = _common_windows(docs, width, common) if len(common) else {}
    blocks = docs.select("doc_id", "text").mapInPandas(
        _suffix_blocks(width, groups, splits, common), f"grp int, tails binary, {PLACES}")
    leaves = blocks.groupBy("grp").applyInPandas(_repeated_leaves(groups), f"bucket int, {PLACES}")
    marks = stored(leaves.groupBy("bucket").applyInPandas(_marks, "repeat_id long, repeat_check long, repeat_places binary"), "repeats")
    return _shortened(docs, marks, width, common, firsts)


def _shortened(docs: DataFrame, marks: DataFrame, width: int, common: np.ndarray, firsts: dict[int, int]) -> DataFrame:
    smallest = np.array([firsts[int(h)] for h in common], np.int64)

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = kept_by_worker("codes", WordCodes)
        for batch in batches:
            texts, counts, removed = [], [], []
            for doc_id, text, places in zip(_ids(batch["doc_id"]), batch["text"], batch["repeat_places"]):
                raw = _text(text)
                words = raw.split()
                starts = [np.frombuffer(places, np.uint32)] if places is not None else []
                if len(common) and len(words) >= width:
                    own = window_hashes(cache.of(words), width)
                    at = np.flatnonzero(_held(own, common))
                    starts.append(at[smallest[np.searchsorted(common, own[at])] < doc_id].astype(np.uint32))
                gone = np.zeros(len(words) + 1, np.int64)
                for s in starts:
                    np.add.at(gone, s, 1)
                    np.add.at(gone, np.minimum(s + width, len(words)), -1)
                lost = np.cumsum(gone[:-1]) > 0
                texts.append(_cut(raw, lost) if lost.any() else text)
                counts.append(len(words))
                removed.append(int(lost.sum()))
            yield batch.drop(columns=["repeat_places"]).assign(text=texts, n_words=counts, n_removed=removed)

    own = docs.drop("n_words", "n_removed")
    joined = own.join(marks, (F.coalesce(own["doc_id"], F.lit(NO_ID)) == marks["repeat_id"])
                      & (F.crc32(own["text"].cast("binary")) == marks["repeat_check"]), "left")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema.fields)
    return joined.drop("repeat_id", "repeat_check").mapInPandas(shorten, f"{schema}, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's word count, removed words and digest of what is left, for 13-word passages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
