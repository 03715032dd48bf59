"""Canonical vocabulary for uploaded values: channels, payment methods, providers, programs.

The vocabulary is a small reference table (tens of rows) that users may
replace. It is read once and turned into literal arrays, after checking that
it stays small enough to inline into expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covewise.functions.literals import literal_array, literal_map
from covewise.functions.text import collapse_spaces, fold, strip_all

MAX_VOCABULARY_ROWS = 10_000


@dataclass
class Vocabulary:
    channels: list[str]
    payments: dict[int, str]  # by code
    payment_terms: list[str]  # with those that have no code
    providers: dict[str, list[str]]
    programs: dict[str, list[str]]
    aliases: dict[str, dict[str, str]]

    @classmethod
    def from_table(cls, vocab: DataFrame) -> "Vocabulary":
        rows = vocab.limit(MAX_VOCABULARY_ROWS + 1).collect()
        if len(rows) > MAX_VOCABULARY_ROWS:
            raise ValueError(f"vocabulary has more than {MAX_VOCABULARY_ROWS} rows; match it with a join instead")
        channels, payments, payment_terms, providers, programs, aliases = set(), {}, set(), {}, {}, {}
        for r in rows:
            if r.field == "channel":
                channels.add(r.term)
            elif r.field == "payment_method":
                payment_terms.add(r.term)
                if r.code is not None:
                    payments[int(r.code)] = r.term
            elif r.field == "provider":
                providers.setdefault(r.layout, set()).add(r.term)
            elif r.field == "program":
                if r.alias:
                    aliases.setdefault(r.layout, {})[r.alias.lower()] = r.term
                programs.setdefault(r.layout, set()).add(r.term)
        return cls(
            sorted(channels), payments, sorted(payment_terms),
            {k: sorted(v) for k, v in providers.items()}, {k: sorted(v) for k, v in programs.items()}, aliases,
        )

    # -- expressions ------------------------------------------------------------------

    def _per_layout(self, layout: Column, table: dict[str, list[str]]) -> Column:
        expr = None
        for lay, terms in table.items():
            arr = literal_array(terms)
            expr = F.when(layout == lay, arr) if expr is None else expr.when(layout == lay, arr)
        empty = F.array().cast("array<string>")
        return empty if expr is None else expr.otherwise(empty)

    def payment(self, value: Column) -> Column:
        t = strip_all(value)
        lt = F.lower(t)
        code = F.regexp_extract(t, r"^([1-6])(\.0)?$", 1)
        by_code = F.try_element_at(literal_map({str(k): v for k, v in sorted(self.payments.items())}), code)
        terms = literal_array(self.payment_terms)
        same = F.try_element_at(F.filter(terms, lambda x: F.lower(x) == lt), F.lit(1))
        return (
            F.when(t == "", None)
            .when(code != "", by_code)
            .when(lt.contains("chuyen khoan") | lt.contains("chuyển khoản"), F.lit(self.payments.get(5)))
            .when(lt.contains("online"), F.lit(self.payments.get(2)))
            .otherwise(F.coalesce(same, t))
        )

    def provider(self, value: Column, layout: Column) -> Column:
        t = collapse_spaces(value)
        lt = F.lower(t)
        cands = self._per_layout(layout, self.providers)
        exact = F.try_element_at(F.filter(cands, lambda x: F.lower(x) == lt), F.lit(1))
        near = F.filter(cands, lambda x: F.lower(x).contains(lt) | lt.contains(F.lower(x)))
        longest = F.try_element_at(F.array_sort(near, lambda a, b: F.when(F.length(a) > F.length(b), -1)
                                                .when(F.length(a) < F.length(b), 1)
                                                .when(a < b, -1).when(a > b, 1).otherwise(0)), F.lit(1))
        return F.when(t == "", None).otherwise(F.coalesce(exact, longest, t))

    def program(self, value: Column, layout: Column) -> Column:
        t = strip_all(value)
        alias_expr = None
        for lay, amap in self.aliases.items():
            m = literal_map(dict(sorted(amap.items())))
            hit = F.try_element_at(m, F.lower(t))
            alias_expr = F.when(layout == lay, hit) if alias_expr is None else alias_expr.when(layout == lay, hit)
        cands = self._per_layout(layout, self.programs)
        same_case = F.try_element_at(F.filter(cands, lambda x: F.lower(x) == F.lower(t)), F.lit(1))
        same_fold = F.try_element_at(F.filter(cands, lambda x: fold(x) == fold(t)), F.lit(1))
        parts = ([alias_expr] if alias_expr is not None else []) + [same_case, same_fold, t]
        return F.when(t == "", None).otherwise(F.coalesce(*parts))

    def channel(self, value: Column) -> Column:
        t = strip_all(value)
        terms = literal_array(self.channels)
        direct = F.try_element_at(F.filter(terms, lambda x: fold(x) == fold(t)), F.lit(1))
        rest = F.when(F.lower(t).startswith("ctv "), F.substring(t, 5, 1 << 30))
        via_ctv = F.try_element_at(F.filter(terms, lambda x: fold(x) == fold(rest)), F.lit(1))
        return F.when(t == "", None).otherwise(F.coalesce(direct, via_ctv, t))
