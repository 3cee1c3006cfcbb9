"""Table contracts: the columns, key, limits and references of each hiring table.

A contract drives reading, validation, typing and storage of a table, so the same
operators serve departments, jobs and hires.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    """What a stored table holds and what a loaded row must satisfy."""

    name: str
    columns: tuple[str, ...]
    key: str = "id"
    integer_columns: tuple[str, ...] = ()
    text_limits: tuple[tuple[str, int], ...] = ()
    timestamp_columns: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str], ...] = ()
    required: tuple[str, ...] = field(default=())

    @property
    def header(self) -> str:
        """The exact header line a CSV upload for this table must carry."""
        return ",".join(self.columns)

    @property
    def required_columns(self) -> tuple[str, ...]:
        return self.required or self.columns

    @property
    def schema(self) -> T.StructType:
        """Stored schema: integers as bigint, times as timestamp without zone."""
        fields = []
        for c in self.columns:
            if c in self.integer_columns:
                dtype: T.DataType = T.LongType()
            elif c in self.timestamp_columns:
                dtype = T.TimestampNTZType()
            else:
                dtype = T.StringType()
            fields.append(T.StructField(c, dtype, True))
        return T.StructType(fields)

    @property
    def text_schema(self) -> T.StructType:
        """All-text schema of a record as read from a file."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


# Stored limits of the hiring schema: name 150 characters, department and job 100.
DEPARTMENTS = TableContract(
    name="departments",
    columns=("id", "department"),
    integer_columns=("id",),
    text_limits=(("department", 100),),
)

JOBS = TableContract(
    name="jobs",
    columns=("id", "job"),
    integer_columns=("id",),
    text_limits=(("job", 100),),
)

HIRES = TableContract(
    name="hired_employees",
    columns=("id", "name", "datetime", "department_id", "job_id"),
    integer_columns=("id", "department_id", "job_id"),
    text_limits=(("name", 150),),
    timestamp_columns=("datetime",),
    foreign_keys=(("department_id", "departments"), ("job_id", "jobs")),
)

CONTRACTS = {c.name: c for c in (DEPARTMENTS, JOBS, HIRES)}

# Tables in the order loads must respect: parents before the tables that refer to them.
LOAD_ORDER = ("departments", "jobs", "hired_employees")


def contract_for(table_name: str) -> TableContract:
    """Look a contract up by its exact table name; unknown names are refused."""
    try:
        return CONTRACTS[table_name]
    except KeyError:
        raise ValueError(f"unknown table {table_name!r}") from None


def dependents_of(table_name: str) -> tuple[str, ...]:
    """Tables whose foreign keys refer to ``table_name``."""
    return tuple(c.name for c in CONTRACTS.values() if any(p == table_name for _, p in c.foreign_keys))
