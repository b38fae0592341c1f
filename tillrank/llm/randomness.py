"""Statistical randomness tests for short strings, implemented as column expressions."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillrank.llm.corpus import bind_once

# Encodings ordered by alphabet size. Each maps to its regex character class and its number of
# digits, lowercase letters, uppercase letters and special characters.
ENCODINGS = {
    "hex": ("0-9a-f", (10, 6, 0, 0)),
    "upper_hex": ("0-9A-F", (10, 0, 6, 0)),
    "base32": ("A-Z2-7", (6, 0, 26, 0)),
    "upper_base36": ("0-9A-Z", (10, 0, 26, 0)),
    "base36": ("0-9a-z", (10, 26, 0, 0)),
    "base62": ("0-9a-zA-Z", (10, 26, 26, 0)),
    "base64": ("0-9a-zA-Z+/_-", (10, 26, 26, 2)),
}

_ALPHABET = f"{digits}{ascii_lowercase}{ascii_uppercase}+/_-"
_CHAR_CLASS_CODES = "0" * 10 + "1" * 26 + "2" * 26 + "3" * 4

# How words and names differ from random strings: the excess probability that two characters are
# equal, and the maximum rate of character class transitions as a fraction of the random rate.
_TEXT_COINCIDENCE_RATE = 0.04
_TEXT_CLASS_CHANGE_RATE = 0.4


def infer_encoding(token: Column) -> Column:
    """Return the encoding in :data:`ENCODINGS` with the smallest alphabet that covers the token."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^[{chars}]+$"), name)
            for name, (chars, _) in ENCODINGS.items()
        )
    )


def score_randomness(token: Column, encoding: Column) -> Column:
    """Test a token of two or more characters against uniform samples from its encoding's alphabet.

    Returns:
        A struct of z-scores, each approximately standard normal for a random token: ``symbols``
        and ``classes`` (chi-squared uniformity of characters and character classes; high means
        non-uniform), ``runs`` (runs test on classes; low means few runs) and ``serial`` (lag-1
        autocorrelation). The ``evidence`` field reverses the null hypothesis: it is at most
        approximately standard normal for ordinary text, and grows with a random token's length.
    """
    class_sizes = F.create_map(
        *(
            F.lit(item)
            for name, (_, sizes) in ENCODINGS.items()
            for item in (name, list(sizes))
        )
    )[encoding]
    classes = F.translate(token, _ALPHABET, _CHAR_CLASS_CODES)
    values = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(_ALPHABET), char)
    )
    counted = F.struct(
        F.length(token).cast("double").alias("length"),
        _array_sum(class_sizes).alias("letters"),
        class_sizes.alias("sizes"),
        bind_once(classes, _count_char_classes).alias("classes"),
        bind_once(values, _compute_value_stats).alias("values"),
    )
    return bind_once(counted, _compute_z_scores)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _count_char_classes(classes: Column) -> Column:
    class_counts = (
        F.length(classes) - F.length(F.replace(classes, F.lit(code))) for code in "0123"
    )
    transitions = F.regexp_count(classes, F.lit(r"(.)(?!\1|$)"))
    return F.struct(
        F.array(*class_counts).alias("members"), transitions.alias("changes")
    )


def _compute_value_stats(values: Column) -> Column:
    """Compute the number of equal-value pairs and the circular lag-1 autocorrelation."""

    def accumulate_pairs(state: Column, value: Column) -> Column:
        prior_count = F.when(state["value"] == value, state["earlier"] + 1).otherwise(
            0.0
        )
        return make_state(value, prior_count, state["pairs"] + prior_count)

    def make_state(value: Column, prior_count: Column, pair_count: Column) -> Column:
        return F.struct(
            value.alias("value"),
            prior_count.alias("earlier"),
            pair_count.alias("pairs"),
        )

    def autocorrelation(centred: Column) -> Column:
        products = F.transform(
            centred, lambda x, i: x * centred[(i + 1) % F.size(centred)]
        )
        squares = F.transform(centred, lambda x: x * x)
        return F.coalesce(
            F.try_divide(_array_sum(products), _array_sum(squares)), F.lit(1.0)
        )

    final_state = F.aggregate(
        F.sort_array(values),
        make_state(F.lit(-1), F.lit(0.0), F.lit(0.0)),
        accumulate_pairs,
    )
    centred = bind_once(
        _array_sum(values) / F.size(values),
        lambda mean: F.transform(values, lambda x: x - mean),
    )
    return F.struct(
        final_state["pairs"].alias("pairs"),
        bind_once(centred, autocorrelation).alias("correlation"),
    )


def _compute_z_scores(counted: Column) -> Column:
    n = counted["length"]
    alphabet_size = counted["letters"]
    class_sizes = counted["sizes"]
    equal_pairs = counted["values"]["pairs"]
    transitions = counted["classes"]["changes"]

    symbol_chi2 = alphabet_size * (2 * equal_pairs + n) / n - n
    class_chi2_terms = F.zip_with(
        counted["classes"]["members"],
        class_sizes,
        lambda observed, size: F.when(
            size > 0, alphabet_size * observed * observed / (n * size)
        ).otherwise(0.0),
    )
    class_dof = F.size(F.filter(class_sizes, lambda size: size > 0)) - 1
    transition_rate = 1 - _array_sum(
        F.transform(class_sizes, lambda size: size * size)
    ) / (alphabet_size * alphabet_size)

    pair_deficit_z = -_binomial_z_score(
        equal_pairs, n * (n - 1) / 2, 1 / alphabet_size + _TEXT_COINCIDENCE_RATE
    )
    transition_excess_z = _binomial_z_score(
        transitions, n - 1, _TEXT_CLASS_CHANGE_RATE * transition_rate
    )
    return F.struct(
        _chi_squared_z_score(symbol_chi2, alphabet_size - 1).alias("symbols"),
        _chi_squared_z_score(_array_sum(class_chi2_terms) - n, class_dof).alias(
            "classes"
        ),
        _binomial_z_score(transitions, n - 1, transition_rate).alias("runs"),
        ((counted["values"]["correlation"] + 1 / (n - 1)) * F.sqrt(n)).alias("serial"),
        ((pair_deficit_z + transition_excess_z) / 2**0.5).alias("evidence"),
    )


def _chi_squared_z_score(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)


def _binomial_z_score(successes: Column, trials: Column, rate: Column) -> Column:
    return (successes - trials * rate) / F.sqrt(trials * rate * (1 - rate))
