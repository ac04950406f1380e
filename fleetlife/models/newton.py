"""Root finding for per-group likelihood equations, where each evaluation is a Spark aggregation."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetlife.operators.lookup import Lookup
from fleetlife.runtime import create_local_df

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200


@dataclass
class _BracketedNewtonSolver:
    """Newton's method for a decreasing function, bisecting when a step leaves the bracket."""

    guess: float = 0.0
    lo: float = -math.inf
    hi: float = math.inf

    def advance(self, value: float, slope: float) -> float:
        """Update the guess and return the relative step size."""
        previous = self.guess
        scale = max(abs(self.guess), 1.0)
        if value == 0:
            return 0.0
        self.lo, self.hi = (previous, self.hi) if value > 0 else (self.lo, previous)
        step_size = min(abs(value / slope) if slope < 0 else math.inf, 2 * scale)
        self.guess += math.copysign(step_size, value)
        if step_size > _TOLERANCE * scale and not self.lo < self.guess < self.hi:
            self.guess = (self.lo + self.hi) / 2
        return abs(self.guess - previous) / scale


def solve_by_group(
    groups_df: DataFrame, evaluate: Callable[[Lookup], DataFrame]
) -> DataFrame:
    """Find the root of a decreasing function for each row of `groups_df`. The root must exist.

    `evaluate` receives the current `guess` of each unconverged group, and returns one row per group
    with that `guess` and the function's `value` and `slope`. Each iteration evaluates all of these
    groups in the same job. The result contains each group's row from `evaluate` at convergence.
    """
    spark = groups_df.sparkSession
    key_cols = groups_df.columns
    schema = (
        "".join(f"{name} {dtype}, " for name, dtype in groups_df.dtypes)
        + "guess double"
    )
    solvers = {tuple(group): _BracketedNewtonSolver() for group in groups_df.collect()}
    converged_rows = []
    for _ in range(_MAX_ITERATIONS):
        guesses = [(*group, solver.guess) for group, solver in solvers.items()]
        evaluated_df = evaluate(Lookup.of_rows(spark, guesses, schema, key_cols))
        for row in evaluated_df.collect():
            group = tuple(row[key] for key in key_cols)
            if solvers[group].advance(row["value"], row["slope"]) <= _TOLERANCE:
                converged_rows.append(row)
                del solvers[group]
        if not solvers:
            return create_local_df(spark, converged_rows, evaluated_df.schema.toDDL())
    raise ArithmeticError(f"The fit did not converge for {sorted(solvers)}")
