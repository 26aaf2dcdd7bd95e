"""Deterministic random value generation."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Pseudorandom values derived from a hash of the seed, the row key and a salt.

    Unlike `rand`, the values are stable across repartitioning and task retries.
    Different salts or key columns produce independent values.

    Attributes:
        row: Name of the key column that identifies each row.
    """

    seed: int
    row: str

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        bits = F.xxhash64(F.lit(f"{self.seed}:{self.row}:{salt}"), self.row)
        return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(
            2**_MANTISSA_BITS
        )

    def below(self, salt: str, bound: int) -> Column:
        """Return a random integer in [0, `bound`)."""
        return F.floor(self.uniform(salt) * bound)

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.uniform(salt) < probability

    def day(self, salt: str, start: date, num_days: int) -> Column:
        """Return a random date within the `num_days` days beginning on `start`."""
        return F.date_add(F.lit(start), self.below(salt, num_days).cast("int"))

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Return a random element of `values`."""
        return cycle(values, self.below(salt, len(values)))


def cycle(values: Sequence[str], index: Column) -> Column:
    """Return the value at the zero-based `index`, wrapping around at the end of `values`."""
    array = F.lit(list(values))
    return F.element_at(array, F.pmod(index, F.size(array)).cast("int") + 1)
