"""Pack several short columns into one string to reduce the size of large shuffles.

Spark allocates eight bytes per field and pads every string. For short values, this overhead makes
up most of the row and compresses poorly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Equal-length rows have identical sizes and offsets, which compress to almost nothing.
_PADDED_BYTES = 64
_ESCAPES = {"%": "%p", ",": "%c"}
_NULL_MARKER = "%"


@dataclass(frozen=True)
class PackingSpec:
    """Layout for packing integer columns (``numbers``) and string columns (``texts``).

    The last string column (e.g. a name) is followed by the values correlated with its suffix, so
    they compress together. The first ``leading`` integers (e.g. a position) precede it. If the last
    string column is null, every column unpacks as null.
    """

    numbers: Sequence[str]
    texts: Sequence[str]
    leading: int = 0

    @property
    def columns(self) -> list[str]:
        """The names of all packed columns."""
        return [*self.numbers, *self.texts]

    def packed(self) -> Column:
        """Encode the columns as a string that is equal for two rows only if all values match."""
        prefix, suffix = (map(self._field, names) for names in self._sides())
        payload = F.concat_ws(",", *prefix, self.texts[-1], *suffix, F.lit(""))
        padding = F.repeat(
            F.lit(" "), F.pmod(-F.octet_length(payload), F.lit(_PADDED_BYTES))
        )
        return F.concat(payload, padding, F.substring(self.texts[-1], 1, 0))

    def unpacked(self, packed: Column, schema: StructType) -> dict[str, Column]:
        """Decode a packed string into columns keyed by name and cast to the types in ``schema``."""

        def take_fields(text: Column, count: int) -> Column:
            return F.substring_index(text, ",", count)

        (prefix, suffix), values = self._sides(), {}
        for index, name in enumerate(prefix, 1):
            values[name] = self._value(
                name, take_fields(take_fields(packed, index), -1)
            )
        for index, name in enumerate(suffix, -len(suffix) - 1):
            values[name] = self._value(name, take_fields(take_fields(packed, index), 1))
        start = (
            F.octet_length(take_fields(packed, len(prefix))) + 2 if prefix else F.lit(1)
        )
        stop = F.octet_length(packed) - F.octet_length(
            take_fields(packed, -len(suffix) - 1)
        )
        values[self.texts[-1]] = F.substr(packed.cast("binary"), start, stop - start)
        return {name: values[name].cast(schema[name].dataType) for name in self.columns}

    def _sides(self) -> tuple[Sequence[str], Sequence[str]]:
        """Return the columns before and after the last string, the only one with unescaped commas."""
        return self.numbers[: self.leading], [
            *self.numbers[self.leading :],
            *self.texts[-2::-1],
        ]

    def _field(self, name: str) -> Column:
        text = F.col(name).cast("string")
        if name in self.texts:
            for char, escaped in _ESCAPES.items():
                text = F.replace(text, F.lit(char), F.lit(escaped))
        return F.coalesce(text, F.lit(_NULL_MARKER))

    def _value(self, name: str, field: Column) -> Column:
        text = F.nullif(field, F.lit(_NULL_MARKER))
        if name in self.texts:
            for char, escaped in reversed(_ESCAPES.items()):
                text = F.replace(text, F.lit(escaped), F.lit(char))
        return text
