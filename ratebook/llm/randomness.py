"""Statistical randomness tests for short strings, implemented as column expressions.

Three tests compare a string with uniform draws from the alphabet of its inferred encoding. Each
gives a z-score that is approximately standard normal for a random string and grows with structure:

- `uniformity`: Pearson's chi-squared over the alphabet, via the Wilson-Hilferty transformation
- `runs`: expected minus observed runs of digits, uppercase letters, lowercase letters and symbols
- `serial`: the lag-1 autocorrelation of the character values

Passing these tests is weak evidence for a short string, so secret detection uses a second p-value,
`p_ordinary`: the probability that an identifier or path of the same length would look as random.
"""

from collections.abc import Callable
from functools import reduce
from math import pi, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook.llm.columns import array_sum, bind_once

# The character classes of each encoding, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "hex_upper": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "base36_upper": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "_-"),
}

# The combined z-score of an identifier or path is assumed to be this value times sqrt(length).
_NON_RANDOM_EFFECT_SIZE = 0.7

_CHAR_CLASS_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"

# Normal tail approximation, accurate to seven decimals: Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of `encoding`, the three z-scores, `p_random` and `p_ordinary`.

    `p_random` combines the three tests using Simes' method and is small if the token is not random.
    The result is null if the token has fewer than two characters or matches no encoding.
    """

    def run_tests(encoding: Column) -> Column:
        values = F.transform(
            F.split(token, ""), lambda char: F.instr(encoding.alphabet, char)
        )
        z_scores = bind_once(
            values,
            lambda bound_values: _compute_z_scores(token, bound_values, encoding),
        )
        result = bind_once(z_scores, lambda z: _with_p_values(z, F.length(token)))
        return F.when(encoding.isNotNull() & (F.length(token) > 1), result)

    return bind_once(_infer_encoding(token), run_tests)


def select_benjamini_hochberg(
    hypotheses: Column,
    p_value: Callable[[Column], Column],
    weight: Callable[[Column], Column],
    rate: float,
) -> Column:
    """Filter the `hypotheses` array to those selected by the weighted Benjamini-Hochberg procedure.

    Each hypothesis gets a share of the false discovery `rate` in proportion to its weight
    (Genovese, Roeder and Wasserman, "False Discovery Control with p-Value Weighting", 2006).
    """

    def select_discoveries(items: Column) -> Column:
        def weighted_p_value(item: Column) -> Column:
            return p_value(item) / weight(item)

        def compute_cutoff(total_weight: Column) -> Column:
            sorted_p_values = F.sort_array(F.transform(items, weighted_p_value))
            return F.array_max(
                F.filter(
                    sorted_p_values, lambda p, i: p * total_weight <= (i + 1) * rate
                )
            )

        cutoff = bind_once(
            array_sum(F.transform(items, weight), "double"), compute_cutoff
        )
        return bind_once(
            cutoff,
            lambda max_p: F.filter(items, lambda item: weighted_p_value(item) <= max_p),
        )

    return bind_once(hypotheses, select_discoveries)


def _infer_encoding(token: Column) -> Column:
    """Infer the encoding with the smallest alphabet that matches the token.

    Letter-only tokens are treated as base62, so single-case strings test as non-random.
    """

    def match_encoding(name: str, char_classes: tuple[str, ...]) -> Column:
        alphabet = "".join(char_classes)
        class_probs = [len(chars) / len(alphabet) for chars in char_classes]
        digit_lookahead = "(?=.*[0-9])" if len(char_classes) == 2 else ""
        fields = {
            "encoding": name,
            "alphabet": alphabet,
            "two_alike": sum(prob**2 for prob in class_probs),
            "three_alike": sum(prob**3 for prob in class_probs),
        }
        encoding = F.struct(
            *(F.lit(value).alias(field) for field, value in fields.items())
        )
        return F.when(token.rlike(f"^{digit_lookahead}[{alphabet}]++\\z"), encoding)

    return F.coalesce(
        *(
            match_encoding(name, char_classes)
            for name, char_classes in ENCODINGS.items()
        )
    )


def _compute_z_scores(token: Column, values: Column, encoding: Column) -> Column:
    n = F.size(values).cast("double")
    k = F.length(encoding.alphabet).cast("double")

    def squared_count(symbol: Column) -> Column:
        return F.pow(n - F.size(F.array_remove(values, symbol)), 2)

    sum_of_squares = array_sum(
        F.transform(F.array_distinct(values), squared_count), "double"
    )
    chi_squared = k / n * sum_of_squares - n
    cbrt_variance = 2 / (9 * (k - 1))
    uniformity = (F.cbrt(chi_squared / (k - 1)) - 1 + cbrt_variance) / F.sqrt(
        cbrt_variance
    )

    p_same = encoding.two_alike
    expected_runs = 1 + (n - 1) * (1 - p_same)
    runs_variance = (n - 1) * p_same * (1 - p_same) + 2 * (n - 2) * (
        encoding.three_alike - p_same * p_same
    )
    runs = (
        expected_runs - F.regexp_count(token, F.lit(_CHAR_CLASS_RUN_PATTERN))
    ) / F.sqrt(runs_variance)

    def lag_product(value: Column, i: Column) -> Column:
        return (value - (k + 1) / 2) * (values[i] - (k + 1) / 2)

    products = F.transform(F.slice(values, 2, F.size(values)), lag_product)
    serial = array_sum(products, "double") / ((k * k - 1) / 12 * F.sqrt(n - 1))
    return F.struct(
        encoding.encoding.alias("encoding"),
        uniformity.alias("uniformity"),
        runs.alias("runs"),
        serial.alias("serial"),
    )


def _with_p_values(z: Column, length: Column) -> Column:
    p_values = F.transform(
        F.array(z.uniformity, z.runs, z.serial),
        lambda score: 2 * _normal_tail_probability(F.abs(score)),
    )
    p_random = F.array_min(
        F.transform(F.sort_array(p_values), lambda p, i: 3 * p / (i + 1))
    )
    combined_z = (z.uniformity + z.runs + z.serial) / sqrt(3)
    p_ordinary = bind_once(
        _NON_RANDOM_EFFECT_SIZE * F.sqrt(length) - combined_z, _normal_tail_probability
    )
    return z.withField("p_random", p_random).withField("p_ordinary", p_ordinary)


def _normal_tail_probability(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds `z`."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = reduce(
        lambda acc, coef: (acc + coef) * t, reversed(_TAIL_COEFFICIENTS), 0.0
    )
    upper_tail = polynomial * F.exp(-z * z / 2) / sqrt(2 * pi)
    return F.abs((z < 0).cast("double") - upper_tail)
