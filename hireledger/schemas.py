"""Stored table definitions, their fixed schemas and the possible record outcomes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A named table. ``schema`` is a DDL string of ``name type`` pairs; types cannot contain spaces."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in schema order."""
        return dict(column.split() for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return list(self.types)


@dataclass(frozen=True)
class Catalog(Table):
    """A lookup table of ids and names referenced by hires."""

    @property
    def label(self) -> str:
        """The column that holds the name."""
        return self.columns[1]

    @property
    def key(self) -> str:
        """The foreign key column in the hires table that references this catalog."""
        return f"{self.label}_id"


DEPARTMENTS = Catalog("departments", "id bigint, department string")
JOBS = Catalog("jobs", "id bigint, job string")
HIRES = Table(
    "hired_employees",
    "id bigint, name string, datetime string, department_id bigint, job_id bigint",
)

CATALOGS = (DEPARTMENTS, JOBS)
STORED_TABLES = (DEPARTMENTS, JOBS, HIRES)
INTEGER_FIELDS = ("id", "department_id", "job_id")

# Lineage columns identify a row's source. Each load writes the ones it has alongside the table's
# columns and to the reject log; they are null for rows ingested from other sources.
LINEAGE_TYPES = {
    "file_name": "string",
    "line_no": "bigint",
    "seq": "bigint",
    "request_id": "bigint",
    "record_index": "int",
    "action": "string",
    "line_count": "bigint",
}

STORED, INVALID, DUPLICATE = OUTCOMES = ("stored", "invalid", "duplicate")


def get_table(name: str) -> Table:
    """Return the stored table called ``name``, or raise ``ValueError`` if it is unknown."""
    for table in STORED_TABLES:
        if table.name == name:
            return table
    valid_names = ", ".join(table.name for table in STORED_TABLES)
    raise ValueError(f"unknown table: {name} (expected one of {valid_names})")
