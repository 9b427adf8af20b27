"""The tag dictionary (stacks and keywords) compiled into column expressions.

The dictionary is a small curated table (hundreds of entries, one row per
stack or keyword).  Jobs look names up through literal maps built from it, so
per-post lookups are plain projections with no shuffle of the post table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Term:
    code: int
    kind: str
    name: str
    aliases: tuple[str, ...]
    excludes: tuple[str, ...]
    category: str | None
    img_url: str | None
    file_order: int


class TagDictionary:
    """Stack and keyword entries in their file order."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.stacks = sorted((t for t in terms if t.kind == "stack"), key=lambda t: t.file_order)
        self.keywords = sorted((t for t in terms if t.kind == "keyword"), key=lambda t: t.file_order)

    @classmethod
    def load(cls, tag_terms: DataFrame) -> "TagDictionary":
        rows = tag_terms.collect()
        return cls([
            Term(int(r["term_code"]), r["kind"], r["name"], tuple(r["aliases"] or ()),
                 tuple(r["excludes"] or ()), r["category"], r["img_url"], int(r["file_order"]))
            for r in rows
        ])

    def entries(self, kind: str) -> list[Term]:
        return self.stacks if kind == "stack" else self.keywords

    def matching_order(self) -> list[Term]:
        """Order in which the tagger tests entries: keywords, then stacks."""
        return self.keywords + self.stacks

    def value_map(self, kind: str, value: str) -> Column:
        entries = self.entries(kind)
        if not entries:
            return F.create_map().cast("map<bigint,string>")
        parts: list[Column] = []
        for t in entries:
            parts += [F.lit(t.code).cast("bigint"), F.lit(getattr(t, value)).cast("string")]
        return F.create_map(*parts)

    def known_codes(self, codes: Column, kind: str) -> Column:
        """Distinct codes of ``codes`` present in the dictionary, ascending."""
        known = [t.code for t in self.entries(kind)]
        return F.filter(F.array_sort(F.array_distinct(codes)), lambda x: x.isin(known))

    def lookup(self, codes: Column, kind: str, value: str = "name") -> Column:
        """Map each code of an (already filtered, ordered) array to ``value``."""
        m = self.value_map(kind, value)
        return F.transform(codes, lambda x: F.try_element_at(m, x))

    def names(self, codes: Column, kind: str) -> Column:
        """Names of the known codes of ``codes`` in ascending code order."""
        return self.lookup(self.known_codes(codes, kind), kind, "name")

    def frame(self, spark, kind: str | None = None) -> DataFrame:
        rows = [t for t in self.terms if kind is None or t.kind == kind]
        schema = ("term_code bigint, kind string, name string, aliases array<string>, "
                  "excludes array<string>, category string, img_url string, file_order int")
        return spark.createDataFrame(
            [(t.code, t.kind, t.name, list(t.aliases), list(t.excludes) or None, t.category,
              t.img_url, t.file_order) for t in rows], schema)
