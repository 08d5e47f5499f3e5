"""Language identification by Bayesian fusion of several kinds of evidence.

The text's likelihood under each language comes from byte trigrams. It is combined with the language that the markup
or metadata declares, weighted by how often each declaration agrees with the texts, and with a prior for the host. A host's prior
is smoothed with that of its address suffix, which is smoothed with that of the whole collection. All of
these are sums over the collection, grouped by declaration, host and suffix; a row's own text is left out of its priors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekwise.llm.words import chunks

CELLS = 1 << 16  # trigrams are counted in so many cells
SAMPLE_ROWS = 20_000  # labelled rows that the trigram model is fitted on, at most
SMOOTHING = 5.0  # rows of the wider group that a narrower group's counts are smoothed with
LOW = np.arange(256, dtype=np.uint16)
LOW[65:91] += 32


def _cells(text: bytes) -> np.ndarray:
    b = LOW[np.frombuffer(b" " + text + b" ", np.uint8)]
    return (b[:-2] * np.uint16(8191)) ^ (b[1:-1] * np.uint16(127)) ^ b[2:]


class Trigrams:
    """Trigram counts of each language; gives the probability of each language for a text, all equally likely before."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.scores = np.log((counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)).T.astype(np.float32)

    def probabilities(self, text: bytes) -> np.ndarray:
        """A third of the log likelihood counts, as each byte is in three trigrams."""
        cells = _cells(text)
        log = sum((self.scores[cells[i : i + CELLS]].sum(axis=0, dtype=np.float64) for i in range(0, len(cells), CELLS)), np.zeros(len(self.languages))) / 3
        p = np.exp(log - log.max())
        return p / p.sum()


def fit(labelled: DataFrame, id: str, text: str = "text", language: str = "lang", rows: int = SAMPLE_ROWS) -> Trigrams:
    """Fit on at most ``rows`` rows with a text and a language, those whose ids have the smallest hashes."""
    known = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    chosen = F.broadcast(known.select(id).orderBy(F.xxhash64(id), id).limit(rows))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch, texts in chunks(batches):
            for name, own in zip(batch.column("language").to_pylist(), texts):
                total = totals.setdefault(name, np.zeros(CELLS, np.int64))
                np.add.at(total, _cells(own), 1)
        if totals:
            yield pa.RecordBatch.from_pydict({"language": list(totals), "counts": [t.tobytes() for t in totals.values()]})

    sample = known.join(chosen, id, "left_semi").select(F.col(language).alias("language"), F.col(text).alias("text"))
    sums: dict[str, np.ndarray] = {}
    for name, counts in sample.mapInArrow(count, "language string, counts binary").toLocalIterator():
        sums[name] = sums.get(name, 0) + np.frombuffer(bytes(counts), np.int64)
    names = sorted(sums) or ["und"]
    return Trigrams(names, np.array([sums.get(n, np.zeros(CELLS)) for n in names]))


def identify(
    docs: DataFrame,
    model: Trigrams,
    save: Callable[[DataFrame, str], DataFrame],
    text: Column,
    declared: Column,
    host: Column,
    suffix: Column,
    least: float = 0.5,
) -> DataFrame:
    """Add ``language`` and ``confidence`` to every row.

    The language is null if the text is null or has no letter, or if no language reaches the probability ``least``. Null declarations,
    hosts and suffixes are values of their own. Columns that already have these names are replaced. ``save(df, name)`` writes a table to
    shared storage and returns it read back.
    """
    spark, names = docs.sparkSession, model.languages
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def by_text(texts: pa.Array) -> pa.Array:
        found = [shared.value.probabilities(t) for t in texts.cast(pa.binary()).fill_null(b"").to_pylist()]
        return pa.array(found, pa.list_(pa.float64()))

    given = docs.drop("language", "confidence")
    keys = {"declared_": declared, "host_": host, "suffix_": suffix}
    evidence = given.withColumns({k: F.coalesce(v, F.lit("")) for k, v in keys.items()} | {"text_": text}).withColumn("by_text_", by_text("text_"))
    p = [F.get("by_text_", i) for i in range(len(names))]

    sums = save(evidence.groupBy(*keys).agg(*[F.sum(x).alias(f"n{i}") for i, x in enumerate(p)]), "language_evidence")

    def total(*by: str, name: str) -> DataFrame:
        return sums.groupBy(*by).agg(F.array(*[F.sum(f"n{i}") for i in range(len(names))]).alias(name))

    overall = [x or 0.0 for x in (total(name="all").first()[0] or [])]
    hosts = save(total("host_", "suffix_", name="by_host_").join(total("suffix_", name="by_suffix_"), "suffix_"), "host_languages")
    declarations = save(total("declared_", name="by_declared_"), "declared_languages")

    def others(column: str, i: int) -> Column:
        """The group's rows in language i without this one."""
        return F.greatest(F.get(column, i) - p[i], F.lit(0.0))

    def share(column: str, i: int, wider: Column) -> Column:
        rows = sum((others(column, k) for k in range(len(names))), F.lit(0.0))
        return (others(column, i) + SMOOTHING * wider) / (rows + SMOOTHING)

    def posterior(i: int) -> Column:
        everywhere = F.lit((overall[i] + 1) / (sum(overall) + len(names)))
        prior = share("by_host_", i, share("by_suffix_", i, everywhere))
        declares = (others("by_declared_", i) + 0.01 * SMOOTHING) / F.lit(overall[i] + SMOOTHING)
        return p[i] * prior * declares

    fused = evidence.join(hosts, ["host_", "suffix_"]).join(declarations, "declared_").withColumn("fused_", F.array(*[posterior(i) for i in range(len(names))]))
    best, mass = F.array_max("fused_"), F.aggregate("fused_", F.lit(0.0), lambda a, x: a + x)
    confidence = F.when(F.regexp_like("text_", F.lit(r"\p{L}")) & (mass > 0), best / mass)
    language = F.get(F.array(*map(F.lit, names)), (F.array_position("fused_", best) - 1).cast("int"))
    return fused.withColumn("confidence_", confidence).select(
        *given.columns, F.when(F.col("confidence_") >= least, language).alias("language"), F.col("confidence_").alias("confidence")
    )
