"""Turning path-named flat columns into nested, typed release documents.

Column names are paths: ``/`` descends into an object, an integer segment is a slot of an array.
An array path without a slot is slot 0. The tree of paths is built once on the driver from the
column names alone, then emitted as SQL text for one ``select`` of ``named_struct``/``array``
expressions (parsed once, rather than built call by call), so the nesting runs inside whole-stage
code generation on every partition.

Rules of the emitted documents:

* empty values are omitted: an object whose leaves are all null is null, and so is an empty
  array, so ``to_json`` never writes ``{}`` or ``[]``;
* array gaps are closed: null slots are dropped;
* slots of one array are padded to one element type, missing fields being null;
* declared list paths (``a;b``) become arrays of strings;
* members of an array with the same non-null ``id`` are merged into one, the later member's
  non-null fields winning.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    slots: dict[int, "_Node"] = field(default_factory=dict)
    column: str | None = None
    is_array: bool = False


def _schema_path(parts: list[str]) -> str:
    return "/".join(p for p in parts if not p.isdigit())


def _build_tree(columns: list[str], arrays: set[str]) -> _Node:
    root = _Node()
    for name in columns:
        parts = name.split("/")
        node = root
        seen: list[str] = []
        i = 0
        while i < len(parts):
            part = parts[i]
            seen.append(part)
            last = i == len(parts) - 1
            if _schema_path(seen) in arrays and not last:
                child = node.children.setdefault(part, _Node(is_array=True))
                if parts[i + 1].isdigit():
                    slot = int(parts[i + 1])
                    seen.append(parts[i + 1])
                    i += 1
                else:
                    slot = 0
                node = child.slots.setdefault(slot, _Node())
            elif last:
                node.children[part] = _Node(column=name)
            else:
                node = node.children.setdefault(part, _Node())
            i += 1
    return root


def _leaf_columns(node: _Node) -> list[str]:
    if node.column is not None:
        return [node.column]
    out: list[str] = []
    for child in node.children.values():
        out += _leaf_columns(child)
    for slot in node.slots.values():
        out += _leaf_columns(slot)
    return out


def _merge_types(a: DataType | None, b: DataType) -> DataType:
    if a is None:
        return b
    if isinstance(a, StructType) and isinstance(b, StructType):
        fields = {f.name: f.dataType for f in a.fields}
        order = [f.name for f in a.fields]
        for f in b.fields:
            if f.name in fields:
                fields[f.name] = _merge_types(fields[f.name], f.dataType)
            else:
                fields[f.name] = f.dataType
                order.append(f.name)
        return StructType([StructField(n, fields[n]) for n in order])
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(_merge_types(a.elementType, b.elementType))
    return a


class _Emitter:
    def __init__(self, types: dict[str, DataType], lists: set[str]):
        self.types = types
        self.lists = lists
        # Arrays whose members are merged by id are built in a first projection, so the merge,
        # which reads the array several times, refers to a column instead of repeating its
        # expression.
        self.staged: dict[str, str] = {}

    def node_type(self, node: _Node, path: list[str]) -> DataType:
        if node.column is not None:
            if _schema_path(path) in self.lists:
                return ArrayType(StringType())
            return self.types[node.column]
        if node.is_array:
            element: DataType | None = None
            for slot in node.slots.values():
                element = _merge_types(element, self.node_type(slot, path))
            return ArrayType(element)
        return StructType([StructField(name, self.node_type(child, path + [name]))
                           for name, child in node.children.items()])

    def leaf(self, node: _Node, path: list[str]) -> str:
        col = _quote(node.column)
        if _schema_path(path) in self.lists:
            parts = f"filter(split({col}, ';'), x -> x != '')"
            return f"CASE WHEN size({parts}) > 0 THEN {parts} END"
        return col

    def struct(self, node: _Node, path: list[str], target: StructType) -> str:
        """A struct of ``target``'s type from the fields ``node`` has, nulls for the others."""
        fields = []
        for f in target.fields:
            child = node.children.get(f.name)
            if child is None:
                value = f"CAST(NULL AS {f.dataType.simpleString()})"
            else:
                value = self.emit(child, path + [f.name], f.dataType)
            fields.append(f"'{f.name}', {value}")
        any_value = " OR ".join(f"{_quote(c)} IS NOT NULL" for c in _leaf_columns(node)) or "false"
        return f"CASE WHEN {any_value} THEN named_struct({', '.join(fields)}) END"

    def emit(self, node: _Node, path: list[str], target: DataType) -> str:
        if node.column is not None:
            return f"CAST({self.leaf(node, path)} AS {target.simpleString()})"
        if node.is_array:
            assert isinstance(target, ArrayType)
            element = target.elementType
            slots = [self.struct(node.slots[k], path, element) for k in sorted(node.slots)]
            arr = f"array_compact(array({', '.join(slots)}))"
            if isinstance(element, StructType) and "id" in element.fieldNames() and len(slots) > 1:
                name = f"_staged_{len(self.staged)}"
                self.staged[name] = arr
                arr = merge_same_id(name, element)
            return f"CASE WHEN size({arr}) > 0 THEN {arr} END"
        assert isinstance(target, StructType)
        return self.struct(node, path, target)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def merge_structs(later: str, earlier: str, dtype: StructType) -> str:
    """SQL of a field-wise merge of two structs of one type: the later non-null fields win,
    nested objects merge recursively."""
    fields = []
    for f in dtype.fields:
        a, b = f"{later}.{_quote(f.name)}", f"{earlier}.{_quote(f.name)}"
        merged = merge_structs(a, b, f.dataType) if isinstance(f.dataType, StructType) else f"coalesce({a}, {b})"
        fields.append(f"'{f.name}', {merged}")
    return (f"CASE WHEN {later} IS NULL THEN {earlier} WHEN {earlier} IS NULL THEN {later} "
            f"ELSE named_struct({', '.join(fields)}) END")


def merge_same_id(arr: str, element: StructType) -> str:
    """SQL merging members of the array column ``arr`` that share a non-null ``id`` into the
    last of them; order is otherwise kept."""
    col = _quote(arr)
    merged = (f"transform({col}, (x, i) -> aggregate(filter(slice({col}, 1, i), y -> y.id = x.id), x, "
              f"(acc, y) -> {merge_structs('acc', 'y', element)}))")
    return (f"filter({merged}, (x, i) -> NOT exists(slice({col}, i + 2, size({col})), "
            f"y -> coalesce(y.id = x.id, false)))")


def release_type(columns: list[str], types: dict[str, DataType], arrays: set[str],
                 lists: set[str]) -> StructType:
    """The nested type that :func:`unflatten` produces for these path columns."""
    tree = _build_tree(columns, arrays)
    emitter = _Emitter(types, lists)
    return emitter.node_type(tree, [])


def in_key_order(kind: DataType) -> DataType:
    """The nested type with the fields of every object in alphabetical order."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, in_key_order(f.dataType)) for f in sorted(kind.fields, key=lambda f: f.name)])
    return ArrayType(in_key_order(kind.elementType)) if isinstance(kind, ArrayType) else kind


def unflatten(df: DataFrame, paths: list[str], arrays: set[str], lists: set[str] = frozenset(),
              name: str = "release", keep: list[str] = (), sort_keys: bool = False) -> DataFrame:
    """Nest the path-named ``paths`` of ``df`` into one struct column ``name``.

    ``arrays`` holds the schema paths (without slot numbers) that are arrays of objects, ``lists``
    the leaf paths whose ``;``-separated text becomes an array of strings. Leaf types are taken
    from ``df``; cast the columns beforehand to type the document. ``keep`` columns are carried
    along unchanged. With ``sort_keys`` the fields of every object are in alphabetical order, so that
    equal documents have equal JSON text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    tree = _build_tree(paths, arrays)
    emitter = _Emitter(types, set(lists))
    target = emitter.node_type(tree, [])
    if sort_keys:
        target = in_key_order(target)
    nested = emitter.emit(tree, [], target)
    staged = df.select("*", *[F.expr(expr).alias(n) for n, expr in emitter.staged.items()])
    return staged.select(*[F.col(k) for k in keep], F.expr(nested).alias(name))
