"""The declaration of how a table is cleaned."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tablewash.frames import require_columns
from tablewash.functions.tokens import FLAG_VALUES, READER_NA_TOKENS, SENTINELS

MEASURE = "measure"
FLAG = "flag"
CATEGORY = "category"

UNBOUNDED = (-math.inf, math.inf)


@dataclass(frozen=True)
class CleaningSpec:
    """Column roles and the rules that go with them. Columns that it does not name pass through.

    Attributes:
        measures: columns that become doubles; their gaps take the median.
        flags: yes/no columns that become integers; their gaps take the most frequent value.
        categories: columns that become stripped lower-case text; gaps take the most frequent value.
        drop: columns that are removed before anything else.
        ranges: the inclusive valid range of a measure. Values outside it are missing.
        flag_values: the code of each stripped, lower-cased spelling of a flag.
        reader_tokens: texts that are missing exactly as they stand.
        sentinels: texts that are missing once stripped and lower-cased.
    """

    measures: Sequence[str] = ()
    flags: Sequence[str] = ()
    categories: Sequence[str] = ()
    drop: Sequence[str] = ()
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict, hash=False)
    flag_values: Mapping[str, int] = field(default_factory=FLAG_VALUES.copy, hash=False)
    reader_tokens: Sequence[str] = READER_NA_TOKENS
    sentinels: Sequence[str] = SENTINELS

    def __post_init__(self) -> None:
        for name in (
            "measures",
            "flags",
            "categories",
            "drop",
            "reader_tokens",
            "sentinels",
        ):
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} must be a list of texts, not one text")
            object.__setattr__(self, name, tuple(getattr(self, name)))
        ranges = {
            name: (float(low), float(high)) for name, (low, high) in self.ranges.items()
        }
        object.__setattr__(self, "ranges", ranges)
        object.__setattr__(self, "flag_values", dict(self.flag_values))

        if repeated := [
            name for name, n in Counter((*self.columns, *self.drop)).items() if n > 1
        ]:
            raise ValueError(f"columns declared more than once: {repeated}")
        if stray := [name for name in ranges if name not in self.measures]:
            raise ValueError(f"ranges given for columns that are not measures: {stray}")
        if empty := [name for name, (low, high) in ranges.items() if not low <= high]:
            raise ValueError(f"empty ranges: {empty}")
        if unmatchable := [
            text
            for text in (*self.sentinels, *self.flag_values)
            if text != text.strip().lower()
        ]:
            raise ValueError(
                f"sentinels and flag spellings must be stripped and lower-case: {unmatchable}"
            )

    @property
    def labels(self) -> tuple[str, ...]:
        """The flags and categories: the columns that are counted rather than averaged."""
        return (*self.flags, *self.categories)

    @property
    def columns(self) -> tuple[str, ...]:
        """Every column with a role: measures, then flags, then categories."""
        return (*self.measures, *self.labels)

    @property
    def roles(self) -> dict[str, str]:
        """The role of each column, in the order of ``columns``."""
        return {
            name: role
            for role in (MEASURE, FLAG, CATEGORY)
            for name in self.columns_of(role)
        }

    def columns_of(self, role: str) -> Sequence[str]:
        """The columns of one role: 'measure', 'flag' or 'category'."""
        by_role = {MEASURE: self.measures, FLAG: self.flags, CATEGORY: self.categories}
        if role not in by_role:
            raise ValueError(f"unknown role {role!r}; expected one of {list(by_role)}")
        return by_role[role]

    def range_of(self, name: str) -> tuple[float, float]:
        """A column's valid range, which is unbounded unless one is declared."""
        return self.ranges.get(name, UNBOUNDED)

    def only(self, columns: Iterable[str]) -> CleaningSpec:
        """The same rules for some of the columns, with nothing to drop."""
        kept = set(columns)
        return replace(
            self,
            measures=[name for name in self.measures if name in kept],
            flags=[name for name in self.flags if name in kept],
            categories=[name for name in self.categories if name in kept],
            ranges={
                name: bounds for name, bounds in self.ranges.items() if name in kept
            },
            drop=(),
        )

    def spelled_like(self, columns: Iterable[str]) -> CleaningSpec:
        """The same rules for a table whose column names differ from the declared ones in case."""
        spellings = {name.lower(): name for name in columns}

        def respelled(names: Iterable[str]) -> list[str]:
            return [spellings.get(name.lower(), name) for name in names]

        return replace(
            self,
            measures=respelled(self.measures),
            flags=respelled(self.flags),
            categories=respelled(self.categories),
            drop=respelled(self.drop),
            ranges=dict(zip(respelled(self.ranges), self.ranges.values())),
        )

    def check(self, df: DataFrame) -> None:
        """Fail, before any job runs, unless the table has every column that is named here."""
        require_columns(df, (*self.columns, *self.drop))
