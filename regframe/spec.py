"""Declarative page layouts.

A ``RecordSpec`` says where each value of a record sits in a detail page:

* scalar fields: the first ``span`` whose id contains a fragment, or ends with it as a whole name;
* keyed grids: the first ``table`` whose id contains a fragment, its rows with an id, and in
  each row the first ``span`` whose id contains a field fragment;
* positional grids: the n-th ``table`` with class ``rgMasterTable``, its rows, and values by
  cell index.

The parser reads these specs on executors; all cleaning and row rules are Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class KeyedGrid:
    """A grid whose rows carry ids and whose values sit in spans with id fragments."""

    name: str
    table_fragment: str
    fields: tuple[tuple[str, str], ...]  # (column name, span id fragment)
    keep_any: tuple[str, ...]  # keep a row when one of these columns is present
    label_prefix: str = ""
    labels: tuple[str, ...] = ()


@dataclass(frozen=True)
class PositionalGrid:
    """A grid read by table position and cell index."""

    name: str
    table_index: int  # among tables with class rgMasterTable, from 0
    fields: tuple[tuple[str, int], ...]  # (column name, cell index from 0)
    min_cells: int
    keep_any: tuple[str, ...]
    drop_continuation: str | None = None  # column whose bare-number values mark spill rows
    label_prefix: str = ""
    labels: tuple[str, ...] = ()


@dataclass(frozen=True)
class RecordSpec:
    """A whole record: scalar fragments and child grids."""

    name: str
    scalars: tuple[str, ...]
    keyed: tuple[KeyedGrid, ...] = ()
    positional: tuple[PositionalGrid, ...] = ()
    extra: dict = field(default_factory=dict)
    exact: tuple[str, ...] = ()  # whole names of further fields, read after ``scalars``

    def reading(self, scalars: tuple[str, ...], exact: tuple[str, ...] = ()) -> "RecordSpec":
        """The same grids with other scalar fields."""
        return replace(self, scalars=scalars, exact=exact)

    def grid(self, name: str) -> KeyedGrid | PositionalGrid:
        for g in self.keyed + self.positional:
            if g.name == name:
                return g
        raise KeyError(name)

    @property
    def children(self) -> tuple[str, ...]:
        return tuple(g.name for g in self.keyed + self.positional)

    def narrowed(self, scalars: bool = True, children: tuple[str, ...] | None = None) -> "RecordSpec":
        """The same layout reading fewer parts, so the parser skips work a job does not need."""
        keep = self.children if children is None else children
        return RecordSpec(
            name=self.name,
            scalars=self.scalars if scalars else (),
            keyed=tuple(g for g in self.keyed if g.name in keep),
            positional=tuple(g for g in self.positional if g.name in keep),
            extra=self.extra,
            exact=self.exact,
        )

    def for_counting(self) -> "RecordSpec":
        """The same layout with only those grid columns that decide whether a row is kept."""

        def deciding(grid):
            names = {*grid.keep_any, getattr(grid, "drop_continuation", None)}
            return replace(grid, fields=tuple(f for f in grid.fields if f[0] in names))

        return replace(self, keyed=tuple(map(deciding, self.keyed)), positional=tuple(map(deciding, self.positional)))
