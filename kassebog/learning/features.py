"""Feature engineering: TF-IDF of the notes, standardised numeric inputs and person indicators.

Tokens and persons are both *terms*. The term table grows with the examples, so it stays a
DataFrame and is only collected after a size check. This module represents features as DataFrames
for any number of examples; ``encoding`` produces the same values as vectors for the random forest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassebog.functions.evaluation import let
from kassebog.functions.text import tokens, value_counts
from kassebog.learning.examples import NUMERIC_INPUTS
from kassebog.operators.skew import SkewJoinLookup, with_global_row_index

TEXT, PERSON, NUMBER = "text:", "person:", "num:"


def inverse_document_frequency(doc_freq: Column, n_documents: Column) -> Column:
    """Return the smoothed IDF, ln((1 + n) / (1 + doc_freq)) + 1."""
    return F.log((1 + n_documents) / (1 + doc_freq)) + 1


def build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return each token in the notes with its index (code point order), ``doc_freq`` and IDF."""
    tokens_df = examples.select(
        F.explode(F.array_distinct(tokens("inputs.notes"))).alias("token")
    )
    doc_freq_df = tokens_df.groupBy("token").agg(F.count("*").alias("doc_freq"))
    idf = inverse_document_frequency(
        F.col("doc_freq"), examples.agg(F.count("*")).scalar()
    )
    indexed_df = with_global_row_index(doc_freq_df, ["token"], "token_index")
    return indexed_df.select("token", "token_index", "doc_freq", idf.alias("idf"))


def with_person_index(
    df: DataFrame, key_cols: Sequence[str], examples: DataFrame
) -> DataFrame:
    """Add each row's ``person_index`` and ``width``, the distinct person count in ``examples``."""
    persons_df = with_global_row_index(
        examples.select("inputs.person").distinct(), ["person"], "person_index"
    )
    n_persons = F.lit(persons_df.count()).cast("bigint")
    return (
        SkewJoinLookup.of(persons_df, "person")
        .join(df, key_cols)
        .withColumn("width", n_persons)
    )


def extract_input_terms() -> Column:
    """Return the prefixed terms in ``inputs``: the person, then every token including repeats."""
    text_terms = F.transform(
        tokens("inputs.notes"), lambda token: F.concat(F.lit(TEXT), token)
    )
    return F.array_prepend(text_terms, F.concat(F.lit(PERSON), "inputs.person"))


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each numeric input over ``n_examples`` rows."""

    n_examples: int
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, examples: DataFrame) -> Scaling:
        """Compute the scaling statistics.

        A constant input uses its value as the mean and 1 as the standard deviation, so it scales
        to exactly 0.
        """
        numeric_cols = [F.col("inputs")[name].cast("double") for name in NUMERIC_INPUTS]
        agg_exprs = (
            F.array(F.min(c), F.max(c), F.avg(c), F.stddev_pop(c)) for c in numeric_cols
        )
        n_examples, *stats = examples.agg(F.count("*"), *agg_exprs).first()
        return cls(
            n_examples,
            [(low or 0.0) if low == high else mean for low, high, mean, _ in stats],
            [1.0 if low == high else stddev or 1.0 for low, high, _, stddev in stats],
        )

    def z_scores(self) -> dict[str, Column]:
        """Return the z-score of each numeric input, keyed by name. A missing month stays null."""
        return {
            name: (F.col("inputs")[name] - mean) / stddev
            for name, mean, stddev in zip(NUMERIC_INPUTS, self.means, self.deviations)
        }


@dataclass(frozen=True)
class FeatureSpace:
    """Fitted feature statistics: numeric ``scaling`` and a term-to-IDF lookup table."""

    scaling: Scaling
    terms: SkewJoinLookup

    @classmethod
    def fit(cls, examples: DataFrame) -> FeatureSpace:
        scaling = Scaling.fit(examples)
        terms_df = examples.select(
            F.explode(F.array_distinct(extract_input_terms())).alias("term")
        )
        idf = inverse_document_frequency(
            F.count("*"), F.lit(scaling.n_examples).cast("bigint")
        )
        idf_df = terms_df.groupBy("term").agg(
            F.when(F.col("term").startswith(TEXT), idf).alias("idf")
        )
        return cls(
            scaling,
            SkewJoinLookup.of(idf_df.withColumn("is_known", F.lit(True)), "term"),
        )

    def with_terms(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Add ``terms``, an array with a (value, term, count) struct per in-vocabulary term.

        The value is the L2-normalised TF-IDF for a token, and 1 for a person.
        """
        term_counts = F.posexplode_outer(value_counts(extract_input_terms())).alias(
            "_index", "_held"
        )
        # Attach the original row to its first term to avoid joining it back after aggregation.
        exploded_df = df.select("*", term_counts).select(
            *key_cols,
            F.col("_held.value").alias("term"),
            F.col("_held.count").alias("count"),
            F.when(F.zeroifnull("_index") == 0, F.struct(*df.columns)).alias("_row"),
        )
        weighted_term = F.struct(
            (F.col("count") * F.col("idf")).alias("value"), "term", "count"
        )
        known_terms = F.sort_array(
            F.collect_list(F.when(F.col("is_known"), weighted_term))
        )
        return (
            self.terms.join(exploded_df, key_cols)
            .groupBy(*key_cols)
            .agg(
                F.first("_row", ignorenulls=True).alias("_row"),
                known_terms.alias("terms"),
            )
            .select("_row.*", _l2_normalise(F.col("terms")).alias("terms"))
        )

    def text_weights(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return ``term_count`` and TF-IDF ``weight`` per input row and in-vocabulary ``token``."""
        weighted_df = self.with_terms(df.select(*key_cols, "inputs"), key_cols)
        tokens_df = weighted_df.select(*key_cols, F.inline_outer("terms")).filter(
            F.col("term").startswith(TEXT)
        )
        return tokens_df.select(
            *key_cols,
            F.substr("term", F.lit(len(TEXT) + 1)).alias("token"),
            F.col("count").alias("term_count"),
            F.col("value").alias("weight"),
        )

    def named_features(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return each row's non-null features in long format; empty if fitted on no examples."""

        def feature_struct(name: Column, value: Column) -> Column:
            return F.struct(name.alias("feature"), value.alias("feature_value"))

        numeric_features = (
            feature_struct(F.lit(NUMBER + name), z)
            for name, z in self.scaling.z_scores().items()
        )
        term_features = F.transform(
            "terms", lambda term: feature_struct(term["term"], term["value"])
        )
        return (
            self.with_terms(df.select(*key_cols, "inputs"), key_cols)
            .select(
                *key_cols, F.inline(F.concat(F.array(*numeric_features), term_features))
            )
            .filter(
                F.col("feature_value").isNotNull() & F.lit(self.scaling.n_examples > 0)
            )
        )


def _l2_normalise(terms: Column) -> Column:
    def add_square(acc: Column, term: Column) -> Column:
        return acc + F.zeroifnull(term["value"] * term["value"])

    def divide_by_norm(norm: Column) -> Column:
        return F.transform(
            terms,
            lambda t: t.withField("value", F.coalesce(t["value"] / norm, F.lit(1.0))),
        )

    return let(F.sqrt(F.aggregate(terms, F.lit(0.0), add_square)), divide_by_norm)
