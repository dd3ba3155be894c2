"""Language identification: character statistics of the text fused with what its source declares."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..storage import checkpointed
from .shingles import list_array, text_blocks

TRIGRAM_BITS = 16
#: Labelled documents that the text model is fitted on, at most, shared evenly by the languages; each has at least one.
TRAINING_DOCUMENTS = 4_000
#: Neighbouring trigrams repeat each other's evidence, and no text is certain beyond this many.
TRIGRAM_WEIGHT = 0.3
MOST_TRIGRAMS = 2_000


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of UTF-8 bytes, letters only and in lower case, and where each text's begin."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    fold = np.full(256, 32, dtype=np.uint32)
    fold[97:123] = fold[65:91] = np.arange(97, 123)
    fold[128:] = np.arange(128, 256)
    letters = fold[data]
    keep = letters != 32
    keep[1:] |= letters[:-1] != 32  # one separator after each word
    letters, count = letters[keep], np.concatenate(([0], np.cumsum(keep)))
    begins = count[offsets - offsets[0]]
    code = letters * np.uint32(0x9E3779B1)
    code[1:] += letters[:-1] * np.uint32(0x85EBCA6B)
    code[2:] += letters[:-2] * np.uint32(0xC2B2AE35)
    return (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - TRIGRAM_BITS), begins


def _trigram_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each trigram occurs in each language; a text weighs as MOST_TRIGRAMS trigrams at most."""
    for batch in batches:
        for part in text_blocks(batch):
            codes, begins = _trigrams(part.column("text"))
            counts = np.diff(begins)
            keys = np.repeat(part.column("language").to_numpy(zero_copy_only=False).astype(np.int64) << TRIGRAM_BITS, counts) | codes
            keys, place = np.unique(keys, return_inverse=True)
            weights = np.bincount(place, np.repeat(np.minimum(1, MOST_TRIGRAMS / np.maximum(counts, 1)), counts), len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(weights)], ["key", "weight"])


class TextModel:
    """Naive Bayes over hashed trigrams."""

    def __init__(self, languages: list[str], log_likelihood: np.ndarray) -> None:
        self.languages, self.log_likelihood = languages, log_likelihood

    @classmethod
    def fit(cls, labelled: DataFrame, text_column: str, language_column: str) -> TextModel:
        """Fit on whole texts of a random sample: at most TRAINING_DOCUMENTS rows, or one for each
        language if there are more languages.

        The languages are all that any row declares, however rare; each gets an equal share
        of the sample, or all its rows if it has fewer.
        """
        rows = labelled.select(F.col(text_column).alias("text"), F.lower(F.trim(language_column)).alias("language")).where("language <> '' and text <> ''")
        sizes = dict(rows.groupBy("language").count().orderBy("language").collect())  # one row for each language
        languages, quota = list(sizes), max(TRAINING_DOCUMENTS // max(len(sizes), 1), 1)
        if not languages:
            return cls([], np.zeros((0, 1 << TRIGRAM_BITS), np.float32))
        # All tasks together offer a few times the rows needed, and small languages all they have.
        offered = rows.sampleBy("language", {language: min(1.0, (4 * quota + 16) / size) for language, size in sizes.items()}, seed=1)
        number = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("text"), "text"))
        sample = offered.withColumn("number", number).where(F.col("number") <= quota)
        found = sample.select("text", (F.array_position(F.array(*map(F.lit, languages)), F.col("language")) - 1).alias("language")) \
            .mapInArrow(_trigram_weights, "key bigint, weight double").groupBy("key").agg(F.sum("weight").alias("weight")).toArrow()
        counts = np.full(len(languages) << TRIGRAM_BITS, 0.05)
        counts[found.column("key").to_numpy()] += found.column("weight").to_numpy()
        counts = counts.reshape(len(languages), -1)
        return cls(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihoods of each text in each language, and its number of trigrams."""
        codes, begins = _trigrams(texts)
        counts, filled = np.diff(begins), np.diff(begins) > 0
        out = np.zeros((len(texts), len(self.languages)))
        for number, table in enumerate(self.log_likelihood if len(codes) else ()):
            out[filled, number] = np.add.reduceat(table[codes], begins[:-1][filled], dtype=np.float64)
        weight = TRIGRAM_WEIGHT * np.minimum(1, MOST_TRIGRAMS / np.maximum(counts, 1))
        return out * weight[:, None], counts


def _text_evidence(model: TextModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch):
                scores, counts = model.scores(part.column("text"))
                scores -= scores.max(axis=1, keepdims=True)
                values = list_array(scores.ravel(), np.full(part.num_rows, scores.shape[1]), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.drop_columns(["text"]).columns, values, pa.array(counts)],
                                                 [*part.drop_columns(["text"]).schema.names, "text_evidence", "trigrams"])

    return score


def _shares(evidence: Column) -> Column:
    """Log evidence as probabilities."""
    powers = F.transform(evidence, F.exp)
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _sums(column: str, size: int) -> list[Column]:
    return [F.sum(F.col(column)[k]).alias(f"s{k}") for k in range(size)]


def _smoothed(counts: DataFrame, parent: str, size: int, strength: float) -> Column:
    """Counts of one level blended with its parent's probabilities, which weigh as ``strength`` documents."""
    total = sum((F.col(f"s{k}") for k in range(size)), F.lit(strength))
    return F.array(*[(F.col(f"s{k}") + strength * F.col(parent)[k]) / total for k in range(size)])


def host_of(address: Column) -> Column:
    """The host of an address in lower case; an address without a scheme is taken as a host name."""
    host = F.lower(F.regexp_extract(F.trim(address), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def identify_language(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", declared_column: str = "lang",
                      address_column: str = "source", model: TextModel | None = None, strength: float = 20.0,
                      least_probability: float = 0.5) -> DataFrame:
    """One row per document: its id, ``language``, ``probability`` and whether it is ``accepted``.

    Four kinds of evidence are multiplied as independent:

    - the text's trigrams under a model of each language;
    - the language that the page's markup declares.  How far to trust each declaration is
      learned from how often texts with it turn out to be in each language;
    - the address suffix (the host's last label, if it has several), and
    - the host, as a prior: the languages of its documents, smoothed towards those of its
      suffix, which in turn are smoothed towards those of all documents.

    A document is accepted if it has any letters and its best language reaches
    ``least_probability``; a text without letters gets language ``und`` and probability 0.
    Null texts count as empty; a null declaration or address gives no evidence.  Languages
    are those that some document declares.  Repeated rows are judged alike.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.lower(F.trim(declared_column)).alias("declared"),
                        host_of(F.col(address_column)).alias("host"))
    model = model or TextModel.fit(docs, text_column, declared_column)
    size = len(model.languages)
    if not size:
        return named.select(F.col("id").alias(id_column), F.lit("und").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    kind = docs.schema[id_column].dataType.simpleString()
    scored = checkpointed(named.mapInArrow(_text_evidence(model), f"id {kind}, declared string, host string, text_evidence array<double>, trigrams bigint"))
    seen = scored.withColumn("suffix", F.when(F.instr("host", ".") > 0, F.substring_index("host", ".", -1))).withColumn("shares", _shares(F.col("text_evidence")))
    counted = checkpointed(seen.where("trigrams > 0").groupBy("declared", "suffix", "host").agg(*_sums("shares", size)))
    sums = [F.sum(f"s{k}").alias(f"s{k}") for k in range(size)]
    everything = counted.agg(*[F.coalesce(F.sum(f"s{k}"), F.lit(0.0)) for k in range(size)]).first()
    base = [(float(n) + 1) / (sum(map(float, everything)) + size) for n in everything]
    overall = F.array(*map(F.lit, base))
    suffixes = counted.where("suffix is not null").groupBy("suffix").agg(*sums).withColumn("overall", overall)
    suffixes = suffixes.select("suffix", _smoothed(suffixes, "overall", size, strength).alias("suffix_prior"))
    hosts = counted.where("host is not null").groupBy("suffix", "host").agg(*sums).join(suffixes, "suffix", "left") \
        .withColumn("suffix_prior", F.coalesce("suffix_prior", overall))
    hosts = hosts.select("host", _smoothed(hosts, "suffix_prior", size, strength).alias("host_prior"))
    # How likely each language is to carry this declaration: one vote of doubt for each pair.
    declared = counted.where("declared is not null").groupBy("declared").agg(*sums).select("declared", F.array(
        *[(F.col(f"s{k}") + 1) / (float(everything[k]) + size + 1) for k in range(size)]).alias("declared_evidence"))
    joined = seen.join(hosts, "host", "left").join(declared, "declared", "left")
    fused = F.transform("text_evidence", lambda e, k: e + F.log(F.coalesce("host_prior", overall)[k])
                        + F.coalesce(F.log(F.col("declared_evidence")[k]), F.lit(0.0)))
    joined = joined.withColumn("fused", fused)
    joined = joined.withColumn("posterior", _shares(F.transform("fused", lambda e: e - F.array_max("fused"))))
    best = F.array_max("posterior")
    language = F.element_at(F.array(*map(F.lit, model.languages)), F.array_position("posterior", best).cast("int"))
    letters = F.col("trigrams") > 0
    return joined.select(F.col("id").alias(id_column), F.when(letters, language).otherwise("und").alias("language"),
                         F.when(letters, best).otherwise(0.0).alias("probability"), (letters & (best >= least_probability)).alias("accepted"))
