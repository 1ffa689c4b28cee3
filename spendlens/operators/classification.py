"""Classify statement lines with ordered merchant rules, applying the first rule that matches.

Evaluating every rule on every line costs O(lines * rules). Instead, a description is only tested
against the rules whose anchor it contains (see ``functions.patterns``), typically one or two. A small
shared rule list is inlined in the query plan, which avoids a shuffle. Household-specific lists are
joined to their lines as arrays. Lists too large for either strategy are joined to descriptions by anchor.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from spendlens.functions import patterns
from spendlens.functions.barriers import with_optimizer_barrier
from spendlens.operators.grouping import salted_join
from spendlens.sources.storage import materialize
from spendlens.vocabulary import PER_LEDGER, UNCATEGORIZED, UNCLASSIFIED, Keys

# Maximum JSON size at which a shared rule list is collected and inlined in the query plan.
MAX_INLINE_BYTES = 200_000

# Maximum size at which a household's rule list is joined to each of its lines as a single array.
MAX_OWN_LIST_BYTES = 50_000

# Maximum number of distinct anchors (four bytes each) to broadcast.
MAX_BROADCAST_ANCHORS = 1_000_000

# Columns that a matching rule assigns to a line. Those that determine rule precedence come first.
_RULE_RESULT_COLUMNS = ("priority", "rule_id", "category", "spend_type")


class RuleList:
    """A validated rule table with ``priority``, ``rule_pattern``, ``category`` and ``spend_type``.

    The lowest priority number takes precedence, with ties broken by the lowest ``rule_id`` if present.
    If ``owner_keys`` is given, a rule only applies to lines with the same values in those columns.
    """

    def __init__(self, rules: DataFrame, owner_keys: Keys = ()):
        self.rules = rules
        self.owner = list(owner_keys)
        self.outcome = [name for name in _RULE_RESULT_COLUMNS if name in rules.columns]
        self._index = (
            rules.withColumn(
                "alternative",
                F.explode(patterns.split_alternatives(F.col("rule_pattern"))),
            )
            .withColumn("anchor", patterns.anchor(F.col("alternative")))
            .select(*self.owner, "anchor", *self.outcome, "alternative")
        )
        self._bytes = self._validate_and_measure()

    def first_match(self, lines: DataFrame, id_column: str = "line_id") -> DataFrame:
        """Add a ``rule`` struct with the result columns of the first matching rule, or null if none matches.

        ``lines`` must have a ``description`` and, if the rules are joined, an ``id_column`` for salting.
        """
        if not self.owner and self._bytes <= MAX_INLINE_BYTES:
            return lines.withColumn(
                "rule", with_optimizer_barrier(self._inline_first_match)
            )
        if self.owner and self._bytes <= MAX_OWN_LIST_BYTES:
            return self._first_own_match(lines, id_column)
        join_keys = [*self.owner, "description"]
        first_rule = F.min(F.struct(*self.outcome)).alias("rule")
        # Deduplicate before the join: of rules with the same pattern, only the first can ever apply.
        index_df = self._index.groupBy(*self.owner, "anchor", "alternative").agg(
            first_rule
        )
        matched_df = self._matches(lines.select(*join_keys).distinct(), index_df)
        first_matches_df = matched_df.groupBy(*join_keys).agg(
            F.min("rule").alias("rule")
        )
        return salted_join(lines, first_matches_df, join_keys, id_column, "left")

    def all_matches(self, texts: DataFrame) -> DataFrame:
        """Join each row to the result columns of every rule that matches its ``description``.

        A rule that matches at several positions may produce duplicate rows.
        """
        return self._matches(texts, self._index)

    def _first_own_match(self, lines: DataFrame, id_column: str) -> DataFrame:
        rule_struct = F.struct(*self.outcome, "anchor", "alternative")
        rule_lists_df = materialize(
            self._index.groupBy(*self.owner).agg(
                F.collect_list(rule_struct).alias("own_list")
            )
        )
        description = F.col("description")
        matching_rules = F.filter(
            "own_list",
            lambda rule: F.contains("folded", rule.anchor)
            & patterns.matches_pattern(description, rule.alternative),
        )
        return (
            salted_join(lines, rule_lists_df, self.owner, id_column, "left")
            .withColumn(
                "folded",
                with_optimizer_barrier(
                    F.when(F.isnotnull("own_list"), patterns.fold_case(description))
                ),
            )
            .withColumn("rule", with_optimizer_barrier(F.array_min(matching_rules)))
            .withColumn("rule", F.col("rule").dropFields("anchor", "alternative"))
            .drop("own_list", "folded")
        )

    def _matches(self, texts: DataFrame, index_df: DataFrame) -> DataFrame:
        candidates_df = _explode_anchor_candidates(
            texts.filter(F.isnotnull("description"))
        )
        anchors_df = self._index.select("anchor").distinct()
        if anchors_df.count() <= MAX_BROADCAST_ANCHORS:
            candidates_df = candidates_df.join(
                F.broadcast(anchors_df), "anchor", "left_semi"
            )
        return (
            salted_join(candidates_df, index_df, [*self.owner, "anchor"], "description")
            .filter(
                patterns.matches_pattern(F.col("description"), F.col("alternative"))
            )
            .drop("anchor", "alternative")
        )

    def _validate_and_measure(self) -> int:
        """Return the largest list's size in bytes. Compiles every pattern so invalid ones fail before any write."""
        stats_df = self._index.groupBy(*self.owner).agg(
            F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("size"),
            F.count_if(patterns.matches_pattern(F.lit(""), F.col("alternative"))).alias(
                "compiled"
            ),
        )
        stats_df = stats_df.agg(F.max("size"), F.sum("compiled"))
        try:
            max_bytes, _ = stats_df.first()
        except Py4JJavaError as error:
            if syntax_error := re.search(
                r"PatternSyntaxException: (.*\n.*)", str(error)
            ):
                raise ValueError(
                    f"invalid rule pattern: {syntax_error.group(1)}"
                ) from None
            raise
        return max_bytes or 0

    @cached_property
    def _inline_first_match(self) -> Column:
        rules_by_anchor = defaultdict(list)
        for row in self._index.collect():
            entry = row.asDict()
            rules_by_anchor[entry.pop("anchor")].append(entry)
        entry_schema = self._index.drop("anchor").schema
        rule_map = F.from_json(
            F.lit(json.dumps(rules_by_anchor)),
            MapType(StringType(), ArrayType(entry_schema)),
        )
        description = F.col("description")
        anchors = patterns.find_anchors(description, rules_by_anchor)
        candidates = F.flatten(
            F.transform(anchors, lambda anchor: F.element_at(rule_map, anchor))
        )
        matching_rules = F.filter(
            candidates,
            lambda rule: patterns.matches_pattern(description, rule.alternative),
        )
        return F.array_min(
            F.transform(matching_rules, lambda rule: rule.dropFields("alternative"))
        )


def classify(
    lines: DataFrame, rules: RuleList, id_column: str = "line_id"
) -> DataFrame:
    """Set ``priority``, ``category`` and ``spend_type`` from the first matching rule.

    Unmatched lines get null, Unclassified and Uncategorized, respectively.
    """
    return _with_rule_result(rules.first_match(lines, id_column))


def classify_with_rule_overrides(
    lines: DataFrame, own: DataFrame, shared: RuleList
) -> DataFrame:
    """Classify each line with its ledger's own rules, falling back to the shared rules.

    ``rule_source`` records which applied: own, shared or none. ``rule_id`` is only set for own rules.
    """
    own_matches_df = (
        RuleList(own, PER_LEDGER).first_match(lines).withColumnRenamed("rule", "own")
    )
    rule_source = (
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("rule"), "shared")
        .otherwise("none")
    )
    resolved_df = shared.first_match(own_matches_df).withColumns(
        {
            "rule_source": rule_source,
            "rule_id": F.col("own.rule_id"),
            "rule": F.coalesce(F.col("own").dropFields("rule_id"), "rule"),
        }
    )
    return _with_rule_result(resolved_df.drop("own"))


def reclassify(
    rows: DataFrame,
    old_rules: RuleList,
    new_rules: RuleList,
    is_fixed: Column,
    id_column: str,
) -> DataFrame:
    """Apply ``new_rules`` to the rows whose current labels came from ``old_rules``.

    Previous labels are kept as ``old_category`` and ``old_spend_type``. ``status`` is the first that applies
    of: fixed, own (labels that the old rules would not assign), relabelled, unchanged. Rows that match no
    new rule keep their labels.
    """
    label_columns = ("category", "spend_type")

    def labels_differ(prefix: str) -> Column:
        return F.expr(
            " OR ".join(f"old_{name} != {prefix}{name}" for name in label_columns)
        )

    old_classified_df = classify(
        rows.withColumnsRenamed({name: f"old_{name}" for name in label_columns}),
        old_rules,
        id_column,
    )
    status = (
        F.when(is_fixed, "fixed")
        .when(labels_differ(""), "own")
        .when(labels_differ("rule."), "relabelled")
    )
    label_exprs = {
        name: F.expr(f"if(status = 'relabelled', rule.{name}, old_{name})")
        for name in label_columns
    }
    status_df = new_rules.first_match(old_classified_df, id_column).withColumn(
        "status", status.otherwise("unchanged")
    )
    return status_df.withColumns(label_exprs).drop("priority", "rule")


def filter_unclassified(classified_df: DataFrame) -> DataFrame:
    """Return the lines that matched no rule."""
    return classified_df.filter(F.col("category") == UNCLASSIFIED)


def filter_needs_review(classified_df: DataFrame) -> DataFrame:
    """Return the lines whose spend type is Uncategorized, either by rule or because no rule matched."""
    return classified_df.filter(F.col("spend_type") == UNCATEGORIZED)


def _with_rule_result(matched: DataFrame) -> DataFrame:
    result_exprs = {
        "priority": F.col("rule.priority"),
        "category": F.coalesce("rule.category", F.lit(UNCLASSIFIED)),
        "spend_type": F.coalesce("rule.spend_type", F.lit(UNCATEGORIZED)),
    }
    return matched.withColumns(result_exprs).drop("rule")


def _explode_anchor_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per candidate ``anchor`` in a description. The position past its end yields the empty anchor."""
    # Case-folded text is ASCII, so casting to binary makes substring O(1) regardless of text length.
    folded_bytes = patterns.fold_case(F.col("description")).cast("binary")
    start_positions = F.sequence(F.lit(1), F.length("folded") + 1)
    ngram = F.substring("folded", F.col("start"), patterns.ANCHOR_LENGTH).cast("string")
    return (
        texts.withColumn("folded", folded_bytes)
        .withColumn("start", F.explode(start_positions))
        .withColumn("anchor", ngram)
        .drop("folded", "start")
    )
