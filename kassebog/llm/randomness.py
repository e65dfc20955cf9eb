"""Column expressions that test whether a string was drawn at random from its alphabet."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassebog.functions.evaluation import let

_ALPHANUMERIC = string.ascii_uppercase + string.ascii_lowercase + string.digits

# Encoding alphabets, smallest first. A string matches the first that contains all its characters.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "_-",
}

# Words, identifiers and paths of n characters are assumed to differ from random strings by at
# least this factor times sqrt(n) standard deviations.
STRUCTURE_PER_CHARACTER = 0.85

_CLASSES = (string.digits, string.ascii_uppercase, string.ascii_lowercase, "+/_-")
_RUN_PATTERN = "|".join(f"[{chars}]+" for chars in _CLASSES)


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``encoding``, three z-scores and ``p_value``, or null if no encoding fits.

    The scores are ``uniformity`` (chi-squared over the alphabet), ``runs`` (of digits, uppercase,
    lowercase and symbols) and ``serial`` (correlation of adjacent characters). A string may pass
    these tests only because it is too short to fail them, so the p-value comes from an equivalence
    test: the probability that structured text of this length looks at least this random.
    """

    def run_tests(encoding: Column) -> Column:
        z_scores = F.struct(
            _uniformity_z_score(token, encoding.alphabet).alias("uniformity"),
            _runs_z_score(token, encoding.same_two, encoding.same_three).alias("runs"),
            _serial_correlation_z_score(token, encoding.alphabet).alias("serial"),
        )

        def build_result(z: Column) -> Column:
            distance = F.sqrt(z.uniformity**2 + z.runs**2 + z.serial**2)
            margin = STRUCTURE_PER_CHARACTER * F.sqrt(F.length(token))
            p_value = let(distance - margin, _normal_cdf)
            return z.withField("encoding", encoding.label).withField("p_value", p_value)

        return F.when(encoding.isNotNull(), let(z_scores, build_result))

    return let(_detect_encoding(token), run_tests)


def _detect_encoding(token: Column) -> Column:
    """Return the token's alphabet and the probabilities that 2 or 3 characters share a class."""
    candidates = []
    for label, alphabet in ALPHABETS.items():
        class_probs = [
            len(set(chars) & set(alphabet)) / len(alphabet) for chars in _CLASSES
        ]
        encoding = F.struct(
            F.lit(label).alias("label"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(sum(prob**2 for prob in class_probs)).alias("same_two"),
            F.lit(sum(prob**3 for prob in class_probs)).alias("same_three"),
        )
        candidates.append(F.when(token.rlike(rf"\A[{alphabet}]{{2,}}\z"), encoding))
    return F.coalesce(*candidates)


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    n = F.octet_length(token).cast("double")
    k = F.length(alphabet)
    sum_of_squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda acc, char: acc + (n - F.octet_length(F.replace(token, char))) ** 2,
    )
    chi_squared = k * sum_of_squares / n - n
    return (chi_squared - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))


def _runs_z_score(token: Column, p_same_two: Column, p_same_three: Column) -> Column:
    n = F.octet_length(token).cast("double")
    expected = 1 + (n - 1) * (1 - p_same_two)
    variance = (n - 1) * p_same_two * (1 - p_same_two) + 2 * (n - 2) * (
        p_same_three - p_same_two**2
    )
    return (F.regexp_count(token, F.lit(_RUN_PATTERN)) - expected) / F.sqrt(variance)


def _serial_correlation_z_score(token: Column, alphabet: Column) -> Column:
    k = F.length(alphabet)
    centred = F.transform(
        F.split(token, ""), lambda char: F.position(char, alphabet) - (k + 1) / 2
    )

    def build_state(total: Column, previous: Column) -> Column:
        return F.struct(total.alias("total"), previous.alias("previous"))

    sum_of_products = F.aggregate(
        centred,
        build_state(F.lit(0.0), F.lit(0.0)),
        lambda acc, value: build_state(acc.total + acc.previous * value, value),
    ).total
    return sum_of_products / ((k * k - 1) / 12 * F.sqrt(F.octet_length(token) - 1))


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.5% in either tail.

    Uses the approximation from Börjesson and Sundberg (1979).
    """
    density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    tail = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    return F.when(z < 0, tail).otherwise(1 - tail)
