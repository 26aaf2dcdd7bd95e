"""Types for defining table schemas and constraints."""

from dataclasses import dataclass
from enum import Enum, auto


class Default(Enum):
    """The default value for a column that is omitted on write."""

    NULL = auto()
    TRUE = auto()
    LOAD_TIME = auto()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        type: Spark data type as a DDL string.
        limit: Maximum string length in code points, excluding trailing spaces.
        references: Name of the parent table, if the column is a foreign key.
        computed: Spark SQL expression from which the column is always derived.
    """

    name: str
    type: str
    required: bool = False
    limit: int | None = None
    references: str | None = None
    default: Default = Default.NULL
    computed: str | None = None

    def taking(self, expression: str) -> str:
        """Return Spark SQL that casts `expression` to this column's type, aliased to its name."""
        return f"CAST({expression} AS {self.type}) AS {self.name}"


@dataclass(frozen=True)
class CheckConstraint:
    """A named Spark SQL condition that must evaluate to true or null for every row."""

    name: str
    condition: str


@dataclass(frozen=True)
class Table:
    """A table definition and its constraints.

    Attributes:
        key: Primary key columns.
        serial: Whether the single key column is generated during the load rather than supplied.
        unique: Additional columns that each have a unique constraint.
        partition_by: Columns used to partition each load on disk.
        folder_fields: Computed fields used in `partition_by` that are not part of the schema.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    serial: bool = False
    unique: tuple[str, ...] = ()
    rule: CheckConstraint | None = None
    partition_by: tuple[str, ...] = ()
    folder_fields: tuple[Field, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The Spark schema as a DDL string."""
        return to_ddl(self.fields)

    @property
    def supplied_fields(self) -> tuple[Field, ...]:
        """The non-computed fields, which are the ones present in an export."""
        return tuple(field for field in self.fields if not field.computed)

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        """The fields that reference a parent table."""
        return tuple(field for field in self.fields if field.references)

    @property
    def candidate_keys(self) -> list[tuple[str, ...]]:
        """The column sets that uniquely identify a row: primary key, then each unique column."""
        return [self.key, *((name,) for name in self.unique)]

    def field(self, name: str) -> Field:
        """Return the field called `name`."""
        return {field.name: field for field in self.fields}[name]


def text(
    name: str,
    max_length: int | None = None,
    required: bool = False,
    references: str | None = None,
) -> Field:
    """Define a string column."""
    return Field(
        name, "string", required=required, limit=max_length, references=references
    )


def to_ddl(fields: tuple[Field, ...]) -> str:
    """Return the Spark schema of `fields` as a DDL string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)
