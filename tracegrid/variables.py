"""Analyzer measurements and their variable and column names at each processing level.

A *variable* is the name used in files and in the catalog (``CO2_Avg``). Its *column* is the same name in lowercase
(``co2_avg``). Only extras, which can have arbitrary names, get a generated column name.
"""

import re
from dataclasses import dataclass
from hashlib import sha256
from typing import Literal

# L0 is the 1-minute series; L1 holds its downsampled means.
Level = Literal["L0", "L1"]


@dataclass(frozen=True)
class Gas:
    """One of the gases that the analyzer measures in rotation.

    Attributes:
        label: Prefix of the published variables, as in ``CO2_Avg`` and ``CO2_SD``.
        header: Name of the reading in the log header.
        species: Species codes of the samples with a fresh reading; other samples repeat a stale value.
        min_samples: Minimum number of fresh readings required for a valid minute.
    """

    label: str
    header: str
    species: tuple[int, ...]
    min_samples: int

    @property
    def name(self) -> str:
        """Value of the ``gas`` column in long-format tables."""
        return self.label.lower()

    @property
    def reading(self) -> str:
        """Column name of the full-resolution reading."""
        return self.header.lower()

    @property
    def avg(self) -> str:
        """Column name of the per-minute mean."""
        return f"{self.name}_avg"

    @property
    def sd(self) -> str:
        """Column name of the per-minute standard deviation."""
        return f"{self.name}_sd"

    @property
    def variables(self) -> tuple[str, str]:
        """Published names of the mean and the standard deviation."""
        return f"{self.label}_Avg", f"{self.label}_SD"


# The standard gases with their log names, species codes and minimum samples per minute.
CO = Gas("CO", "CO", species=(1, 4), min_samples=30)
CO2 = Gas("CO2", "CO2_dry", species=(2, 3), min_samples=30)
CH4 = Gas("CH4", "CH4_dry", species=(3,), min_samples=15)
GASES = (CO, CO2, CH4)


@dataclass(frozen=True)
class Analyzer:
    """An analyzer's log format and the log columns to include in the time series.

    Attributes:
        gases: Readings that are masked by species, require a minimum sample count, and are published with a
            standard deviation.
        auxiliaries: Header names of readings that are only averaged, such as the valve position.
        extras: Like auxiliaries, but with arbitrary names and also included in L1. An auxiliary may be listed here too.
        date_formats: Spark datetime patterns, such as ``M/d/yyyy``, for log dates that are not in ``yyyy-MM-dd`` format.
        skip_lines: Zero-based line numbers to skip in every log, such as a preamble or a units row.
    """

    gases: tuple[Gas, ...] = GASES
    auxiliaries: tuple[str, ...] = ("MPVPosition", "H2O")
    date_formats: tuple[str, ...] = ()
    skip_lines: tuple[int, ...] = ()
    extras: tuple[str, ...] = ()

    def column(self, variable: str) -> str:
        """Return a variable's column name. Extras get a deterministic hash of their exact name to avoid collisions."""
        if variable not in self.extras or variable in self.auxiliaries:
            return variable.lower()
        return f"x_{re.sub('[^a-z0-9]+', '_', variable.lower())}_{sha256(variable.encode()).hexdigest()[:8]}"

    @property
    def averaged(self) -> list[str]:
        """Header names of the auxiliaries and the extras."""
        return list(dict.fromkeys([*self.auxiliaries, *self.extras]))

    @property
    def log_variables(self) -> list[str]:
        """Header names of the numeric log fields."""
        return ["species", *(gas.header for gas in self.gases), *self.averaged]

    @property
    def auxiliary_columns(self) -> list[str]:
        """Column names of the auxiliaries and the extras, shared by the sample and minute tables."""
        return [self.column(name) for name in self.averaged]

    @property
    def readings(self) -> list[str]:
        """Sample columns that hold measurements."""
        return [*(gas.reading for gas in self.gases), *self.auxiliary_columns]

    @property
    def l1_variables(self) -> list[str]:
        """Variables of the downsampled series."""
        return [
            *(name for gas in self.gases for name in gas.variables),
            "Height",
            *self.extras,
        ]

    @property
    def l0_variables(self) -> list[str]:
        """Variables of the 1-minute series."""
        return list(dict.fromkeys([*self.l1_variables, *self.auxiliaries]))

    def variables(self, level: Level) -> list[str]:
        """Return the variables of the given processing level."""
        return {"L0": self.l0_variables, "L1": self.l1_variables}[level]

    @property
    def l0_columns(self) -> list[str]:
        """Value columns of the 1-minute series."""
        return [self.column(name) for name in self.l0_variables]

    @property
    def l1_columns(self) -> list[str]:
        """Value columns of the downsampled series."""
        return [self.column(name) for name in self.l1_variables]


DEFAULT_ANALYZER = Analyzer()
GASES_ONLY_ANALYZER = Analyzer(auxiliaries=())

# L1 aggregation window sizes, in minutes.
L1_FREQUENCIES = (1, 5, 10, 30, 60)

# Decimal places of published values.
PUBLISHED_DECIMAL_PLACES = 4
