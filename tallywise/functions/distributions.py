"""Tail probabilities as SQL fragments, intended for one aggregated row per test.

Spark SQL has no special functions, but Spark bundles Apache Commons Math, which `java_method`
can call without leaving the JVM. Every argument is a SQL expression, and nulls propagate.
"""

from collections.abc import Sequence

from tallywise.functions.sqltext import literal

# Above this many degrees of freedom, rounding error outweighs any change in the tail probability.
ASYMPTOTIC_DF = 1e9


def normal_sf(z: str) -> str:
    """Return SQL for P(Z > z), where Z is standard normal."""
    return f"({_call_special_function('Erf', 'erfc', f'({z}) / sqrt(2)')} / 2)"


def normal_two_sided_p_value(z: str) -> str:
    """Return SQL for P(|Z| > |z|), where Z is standard normal."""
    return f"(2 * {normal_sf(f'abs({z})')})"


def f_sf(f: str, df1: str, df2: str) -> str:
    """Return SQL for P(F > f) with `df1` and `df2` degrees of freedom."""
    df2 = f"if({df2} > {literal(ASYMPTOTIC_DF)}, {literal(ASYMPTOTIC_DF)}, {df2})"
    x = f"try_divide({df2}, ({df2}) + ({df1}) * ({f}))"
    return _call_special_function(
        "Beta", "regularizedBeta", x, f"({df2}) / 2", f"({df1}) / 2"
    )


def t_two_sided_p_value(t: str, df: str) -> str:
    """Return SQL for P(|T| > |t|), where T is Student's t with `df` (possibly fractional) degrees of freedom."""
    return f_sf(f"pow({t}, 2)", "1", df)


def chi_squared_sf(x: str, df: str) -> str:
    """Return SQL for P(X > x), where X is chi-squared with `df` degrees of freedom."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", f"({df}) / 2", f"({x}) / 2"
    )


def normal_quantile(p: str) -> str:
    """Return SQL for the standard normal quantile z such that P(Z <= z) = p."""
    return f"(sqrt(2) * {_call_special_function('Erf', 'erfInv', f'2 * ({p}) - 1')})"


def polynomial(x: str, coefficients: Sequence[float]) -> str:
    """Return SQL for a polynomial in `x`, with coefficients in ascending order of degree."""
    head, *rest = coefficients
    return (
        f"({literal(float(head))} + ({x}) * {polynomial(x, rest)})"
        if rest
        else literal(float(head))
    )


def _call_special_function(class_name: str, method_name: str, *arguments: str) -> str:
    values = [f"double({argument})" for argument in arguments]
    all_not_null = " AND ".join(f"{value} IS NOT NULL" for value in values)
    call = f"java_method('org.apache.commons.math3.special.{class_name}', '{method_name}', {', '.join(values)})"
    return f"if({all_not_null}, double({call}), NULL)"
