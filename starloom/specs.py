"""Entity specs: the declared shape of every source export and target table.

A spec holds everything the generic loaders need to know about an entity:
the source table, the natural key, the parent link, the descriptive
attributes compared by Type 1 logic and the declared text limits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared text limit of the source system, in characters.
TEXT_LIMIT = 256
# category_desc is the one column declared wider.
CATEGORY_TEXT_LIMIT = 1024

VALIDITY_FIELDS = (
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("close_date", T.TimestampNTZType()),
    T.StructField("active_flag", T.BooleanType()),
)


@dataclass(frozen=True)
class DimensionSpec:
    """One slowly changing dimension.

    ``attributes`` are overwritten in place (Type 1).  A child dimension also
    carries ``parent``; a change of the parent's surrogate key opens a new
    version (Type 2).
    """

    name: str
    attributes: tuple[str, ...]
    parent: str | None = None
    text_limits: dict[str, int] = field(default_factory=dict)

    @property
    def source_table(self) -> str:
        return f"src_{self.name}"

    @property
    def parent_id(self) -> str | None:
        """Snapshot column naming the parent's natural key."""
        return f"{self.parent}_id" if self.parent else None

    @property
    def parent_sk(self) -> str | None:
        """Dimension column holding the parent's surrogate key."""
        return f"{self.parent}_id_sk" if self.parent else None

    def limit(self, column: str) -> int:
        return self.text_limits.get(column, TEXT_LIMIT)

    @property
    def snapshot_columns(self) -> list[str]:
        cols = ["id"]
        if self.parent:
            cols.append(self.parent_id)
        return cols + list(self.attributes)

    @property
    def snapshot_schema(self) -> T.StructType:
        fields = [T.StructField("id", T.LongType())]
        if self.parent:
            fields.append(T.StructField(self.parent_id, T.LongType()))
        fields += [T.StructField(a, T.StringType()) for a in self.attributes]
        return T.StructType(fields)

    @property
    def landing_schema(self) -> T.StructType:
        return T.StructType(
            self.snapshot_schema.fields + [T.StructField("export_ts", T.TimestampNTZType())]
        )

    @property
    def filled(self) -> tuple[str, ...]:
        """Columns that are never NULL in an export."""
        return ("id",)

    @property
    def text_columns(self) -> tuple[str, ...]:
        return self.attributes

    @property
    def columns(self) -> list[str]:
        """Target columns in order."""
        cols = ["id_sk", "source_id"]
        if self.parent:
            cols.append(self.parent_sk)
        return cols + list(self.attributes) + ["start_date", "close_date", "active_flag"]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField("id_sk", T.LongType()), T.StructField("source_id", T.LongType())]
        if self.parent:
            fields.append(T.StructField(self.parent_sk, T.LongType()))
        fields += [T.StructField(a, T.StringType()) for a in self.attributes]
        return T.StructType(fields + list(VALIDITY_FIELDS))


@dataclass(frozen=True)
class FactSpec:
    """A fact: events that point at dimensions and carry measures.

    ``required`` and ``optional`` name the dimensions an event points at, by a
    column ``<dimension>_id``.  An event without a current member of a required
    one is skipped; without one of an optional one it has a NULL key.  ``measures``
    are the columns taken over as they are.
    """

    name: str
    fact_table: str
    measures: tuple[T.StructField, ...]
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    aggregate_table: str | None = None

    @property
    def source_table(self) -> str:
        return f"src_{self.name}"

    @property
    def dimensions(self) -> tuple[str, ...]:
        return self.required + self.optional

    @property
    def snapshot_schema(self) -> T.StructType:
        ids = ["id", *[f"{d}_id" for d in self.dimensions]]
        return T.StructType([T.StructField(c, T.LongType()) for c in ids] + list(self.measures))

    @property
    def snapshot_columns(self) -> list[str]:
        return self.snapshot_schema.fieldNames()

    @property
    def landing_schema(self) -> T.StructType:
        return T.StructType(
            self.snapshot_schema.fields + [T.StructField("export_ts", T.TimestampNTZType())]
        )

    @property
    def filled(self) -> tuple[str, ...]:
        return ("id", *[f"{d}_id" for d in self.required])

    @property
    def text_columns(self) -> tuple[str, ...]:
        return ()

    def limit(self, column: str) -> int:
        return TEXT_LIMIT

    @property
    def fact_schema(self) -> T.StructType:
        keys = ["id_sk", "source_id", *[f"{d}_id_sk" for d in self.dimensions]]
        return T.StructType(
            [T.StructField(c, T.LongType()) for c in keys]
            + list(self.measures)
            + [T.StructField("load_date", T.TimestampNTZType())]
        )

    @property
    def fact_columns(self) -> list[str]:
        return self.fact_schema.fieldNames()

    @property
    def aggregate_schema(self) -> T.StructType:
        """Totals per month and store."""
        return T.StructType(
            [
                T.StructField("id_sk", T.LongType()),
                T.StructField("month", T.StringType()),
                T.StructField("store_id_sk", T.LongType()),
                T.StructField("amount", T.DecimalType(38, 0)),
                T.StructField("discount", T.DecimalType(38, 0)),
            ]
        )

    @property
    def aggregate_columns(self) -> list[str]:
        return self.aggregate_schema.fieldNames()


COUNTRY = DimensionSpec("country", ("country_desc",))
REGION = DimensionSpec("region", ("region_desc",), parent="country")
STORE = DimensionSpec("store", ("store_desc",), parent="region")
CATEGORY = DimensionSpec(
    "category", ("category_desc",), text_limits={"category_desc": CATEGORY_TEXT_LIMIT}
)
SUBCATEGORY = DimensionSpec("subcategory", ("subcategory_desc",), parent="category")
PRODUCT = DimensionSpec("product", ("product_desc",), parent="subcategory")
CUSTOMER = DimensionSpec(
    "customer",
    (
        "customer_first_name",
        "customer_middle_name",
        "customer_last_name",
        "customer_address",
    ),
)

# Load order of a full refresh: every parent before its children.
DIMENSIONS: tuple[DimensionSpec, ...] = (
    COUNTRY,
    REGION,
    STORE,
    CATEGORY,
    SUBCATEGORY,
    PRODUCT,
    CUSTOMER,
)

SALES = FactSpec(
    "sales",
    "sales_fact",
    measures=(
        T.StructField("transaction_time", T.TimestampNTZType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("amount", T.DecimalType(20, 2)),
        T.StructField("discount", T.DecimalType(20, 2)),
    ),
    required=("store", "product"),
    optional=("customer",),
    aggregate_table="sales_month_store",
)

LOCATION_HIERARCHY = ("country", "region", "store")
PRODUCT_HIERARCHY = ("category", "subcategory", "product")

SOURCE_SPECS = {spec.name: spec for spec in DIMENSIONS} | {"sales": SALES}


@dataclass(frozen=True)
class Star:
    """Dimensions, declared in any order, and the fact that points at them, if any."""

    dimensions: tuple[DimensionSpec, ...]
    fact: FactSpec | None = None

    def __post_init__(self):
        names = [s.name for s in self.dimensions]
        if len(set(names)) < len(names):
            raise ValueError(f"dimensions declared twice: {sorted({n for n in names if names.count(n) > 1})}")
        needed = {s.parent for s in self.dimensions if s.parent} | set(self.fact.dimensions if self.fact else ())
        if needed - set(names):
            raise ValueError(f"dimensions not declared: {sorted(needed - set(names))}")
        self.chains()

    def spec(self, name: str) -> DimensionSpec | FactSpec:
        """The spec of an entity by the name of its source."""
        for spec in self.entities():
            if spec.name == name:
                return spec
        raise KeyError(f"unknown entity {name!r}")

    def entities(self) -> list[DimensionSpec | FactSpec]:
        return [*self.dimensions, *([self.fact] if self.fact else [])]

    def ancestors(self, name: str) -> list[str]:
        """The chain of dimensions that must load before ``name``, root first."""
        chain: list[str] = []
        parent = self.spec(name).parent
        while parent:
            if parent in chain or parent == name:
                raise ValueError(f"{name} is its own ancestor")
            chain.insert(0, parent)
            parent = self.spec(parent).parent
        return chain

    def chains(self) -> list[list[str]]:
        """Dimensions grouped into hierarchies that share no parent, each parents first."""
        by_root: dict[str, list[str]] = {}
        for name in sorted((s.name for s in self.dimensions), key=lambda n: len(self.ancestors(n))):
            by_root.setdefault((self.ancestors(name) or [name])[0], []).append(name)
        return list(by_root.values())

    def tables(self) -> dict[str, T.StructType]:
        """The schema of every target table."""
        out = {s.name: s.schema for s in self.dimensions}
        if self.fact:
            out[self.fact.fact_table] = self.fact.fact_schema
            if self.fact.aggregate_table:
                out[self.fact.aggregate_table] = self.fact.aggregate_schema
        return out

    def part(self, dimensions: tuple[str, ...] | list[str], fact: bool) -> Star:
        """The star with these dimensions only, and with or without the fact."""
        return Star(tuple(s for s in self.dimensions if s.name in dimensions), self.fact if fact else None)


RETAIL = Star(DIMENSIONS, SALES)


def dimension_spec(name: str) -> DimensionSpec:
    for spec in DIMENSIONS:
        if spec.name == name:
            return spec
    raise KeyError(f"unknown dimension {name!r}")


def ancestors(name: str) -> list[str]:
    """The chain of dimensions that must load before ``name``, root first."""
    return RETAIL.ancestors(name)
