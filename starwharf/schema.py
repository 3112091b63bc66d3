"""Table specs that drive validation, cleaning and upserts."""

from dataclasses import dataclass

MONEY = "decimal(10,2)"


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and the constraints enforced on load."""

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered fields, its key columns, and the insert-only columns excluded from updates."""

    name: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    insert_only: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the order given."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)

    def without(self, *names: str) -> tuple[Field, ...]:
        """Return all fields except the named ones, in schema order."""
        return tuple(field for field in self.fields if field.name not in names)
