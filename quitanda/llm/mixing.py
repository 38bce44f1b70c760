"""Mix sources to target weights by pivotal sampling, using only built-in Spark functions.

A source upsampled to 1.4 times its word count includes every document once, and again with
probability 0.4. Independent sampling would miss the target through variance. Pivotal sampling
(Deville and Tillé, 1998) instead pairs two undecided documents and randomly transfers expected
word count between them until one is fully selected or rejected. This preserves each document's
inclusion probability and the pair's total expected word count.

The pairwise steps run as a tree reduction. Each node resolves a few hundred documents and passes
one residual to its parent, so tasks stay small however large the source. Only the root's residual
needs rounding, so a source misses its target by at most half of that document's word count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.llm.frames import broadcast_if_small, text_or_empty, temp_column_name
from quitanda.operators.joins import join_dimension
from quitanda.sources.parquet import WorkTables, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixer:
    """Resamples sources into a weighted mix, measured in words delimited by ASCII whitespace.

    ``weights`` maps source names to weights, defaulting to 0 for unlisted sources. A sequence is
    instead cycled over the sources in code point order. The word budget, ``total_share`` of all
    words, is allocated by weight. Each source is capped at ``max_epochs`` times its word count, and
    the excess is redistributed to the others.

    A null source is treated as a separate source and sorts last. Null text is treated as empty;
    documents without words are included only in their source's full epochs. Duplicate rows (same
    id, source and text) are each counted and share one sampling decision. Null ids are allowed.
    Empty input returns no rows. The output is deterministic for the same rows and ``seed``,
    regardless of partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    fan_in: int = 256
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0 or self.total_share < 0 or self.fan_in < 2:
            raise ValueError(
                "Expected weights and a share of 0 or more, and a fan-in of 2 or more"
            )

    def plan(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

        ``target`` is the source's target word count, and ``taken`` is the word count across all
        copies of the row. Other input columns are ignored.
        """
        sizes_df, targets_df, sampled_df = self._draw(docs_df)
        joined_df = join_dimension(
            join_dimension(sizes_df, targets_df, "source"),
            sampled_df,
            "unit",
            "left",
            keys_from=sizes_df,
        )
        copies = F.col("epochs") + F.coalesce("extra", F.lit(0))
        return joined_df.select(
            F.col("id").alias(self.id_column),
            *("size", "source_size", "target"),
            (F.col("size") * copies).alias("taken"),
            copies.alias("copies"),
        )

    def mix(self, docs_df: DataFrame) -> DataFrame:
        """Replicate each row by its ``copies`` count from ``plan``, leaving all columns unchanged."""
        _, targets_df, sampled_df = self._draw(docs_df)
        source_column, unit_column, epochs_column, extra_column, copy_column = (
            temp_columns
        ) = [temp_column_name() for _ in range(5)]
        df = docs_df.withColumns(
            {source_column: self._source(), unit_column: self._unit()}
        )
        df = join_dimension(
            df,
            targets_df.select("source", "epochs").toDF(source_column, epochs_column),
            source_column,
        )
        df = df.join(
            broadcast_if_small(sampled_df.toDF(unit_column, extra_column)),
            unit_column,
            "left",
        )
        copies = F.col(epochs_column) + F.coalesce(extra_column, F.lit(0))
        return df.withColumn(
            copy_column, F.explode(F.array_repeat(F.lit(0), copies))
        ).drop(*temp_columns)

    def _source(self) -> Column:
        return _source_key(F.col(self.source_column))

    def _unit(self) -> Column:
        """Return the sampling unit's hash key, which also orders and seeds the pivotal steps."""
        return F.xxhash64(
            F.lit(self.seed), self.id_column, self._source(), self.text_column
        )

    def _draw(self, docs_df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return row word counts, source targets, and each ``unit`` sampled for an ``extra`` copy."""
        word_count = F.regexp_count(
            text_or_empty(self.text_column), F.lit(_WORD_PATTERN)
        )
        sizes_df = docs_df.select(
            F.col(self.id_column).alias("id"),
            self._source().alias("source"),
            self._unit().alias("unit"),
            word_count.cast("long").alias("size"),
        )
        sizes_df = materialize(sizes_df, "sizes")
        targets_df = materialize(self._targets(sizes_df), "targets")
        units_df = sizes_df.groupBy("source", "unit").agg(F.sum("size").alias("size"))
        candidates_df = join_dimension(
            units_df, targets_df, "source", keys_from=sizes_df
        ).select(
            "source",
            "rows",
            "unit",
            "size",
            (F.col("size") * F.col("chance")).alias("mass"),
        )
        max_source_rows = targets_df.agg(F.max("rows")).first()[0] or 0
        with WorkTables() as work_tables:
            selected_df = self._tournament(
                candidates_df.where(F.col("mass") > 0), max_source_rows, work_tables
            )
            sampled_df = selected_df.distinct().withColumn("extra", F.lit(1))
            return sizes_df, targets_df, materialize(sampled_df, "drawn")

    def _targets(self, sizes_df: DataFrame) -> DataFrame:
        """Compute each source's ``target``, split into full ``epochs`` and a fractional ``chance``.

        The unpartitioned windows process only one row per source.
        """
        sources_df = sizes_df.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("rows")
        )
        sources_df = sources_df.withColumn("weight", self._weight())
        size = F.col("source_size")
        weight = F.col("weight")
        cap = size * self.max_epochs
        global_window = Window.partitionBy()

        # Water-filling: sources reach their caps in this order. A source's level is the words per unit
        # of weight if only the preceding sources were capped. The true level is the maximum of these.
        saturation_window = Window.orderBy(
            F.try_divide(cap, weight).asc_nulls_last(), "source"
        )

        def sum_preceding(value: Column) -> Column:
            return F.sum(value).over(saturation_window) - value

        remaining_words = F.sum(size).over(
            global_window
        ) * self.total_share - sum_preceding(cap)
        remaining_weight = F.sum(weight).over(global_window) - sum_preceding(weight)
        level = F.when(
            weight > 0, F.try_divide(remaining_words, remaining_weight)
        ).otherwise(0.0)
        target = F.least(
            cap.cast("double"), weight * F.max("level").over(global_window)
        )
        sources_df = sources_df.withColumn("level", level).withColumn("target", target)

        rate = F.coalesce(F.try_divide("target", size), F.lit(0.0))
        rate_columns = {
            "epochs": F.floor(rate).cast("int"),
            "chance": rate - F.floor(rate),
        }
        return sources_df.withColumns(rate_columns).drop("weight", "level")

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            map_entries = [
                (_source_key(F.lit(s)), F.lit(float(w)))
                for s, w in self.weights.items()
            ]
            return F.coalesce(
                F.create_map(*chain(*map_entries))[F.col("source")], F.lit(0.0)
            )
        source_index = F.row_number().over(Window.orderBy("source")) - 1
        return F.lit([float(weight) for weight in self.weights])[
            source_index % len(self.weights)
        ]

    def _tournament(
        self, candidates_df: DataFrame, max_source_rows: int, work_tables: WorkTables
    ) -> DataFrame:
        """Select units by tree reduction. ``mass`` is the expected number of words a unit adds."""
        selected_dfs = []
        for level in count(1):
            num_nodes = F.ceil(F.col("rows") / float(self.fan_in**level))
            node_id = F.pmod(F.xxhash64(F.lit(level), "unit"), num_nodes)
            node_units = F.sort_array(F.collect_list(F.struct("unit", "size", "mass")))
            nodes_df = candidates_df.groupBy("source", "rows", node_id).agg(
                node_units.alias("field")
            )
            results_df = nodes_df.select(
                "source", "rows", F.inline(F.array(_pivotal_sample("field", level)))
            )
            candidates_df = work_tables.add(results_df, "residuals")
            selected_dfs.append(
                candidates_df.select(F.explode("winners").alias("unit"))
            )
            if self.fan_in**level >= max_source_rows:
                rounded_up_df = candidates_df.where(
                    2 * F.col("mass") >= F.col("size")
                ).select("unit")
                return reduce(DataFrame.union, selected_dfs, rounded_up_df)


def _source_key(name: Column) -> Column:
    """Build a non-null join key that preserves the sort order of the names, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), name.cast("string")), F.lit("1"))


def _pivotal_sample(units_column: str, level: int) -> Column:
    """Reduce a node's units to the selected ones (``winners``) and one undecided residual."""

    def build_state(unit: Column, mass: Column, selected: Column) -> Column:
        return F.struct(
            unit["unit"].alias("unit"),
            unit["size"].alias("size"),
            mass.alias("mass"),
            selected.alias("winners"),
        )

    def apply_pivotal_step(acc: Column, candidate: Column) -> Column:
        mass = acc["mass"] + candidate["mass"]
        selected = acc["winners"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            """Select the recipient if the combined mass covers its size; otherwise reject the donor."""
            selected_state = build_state(
                donor,
                mass - recipient["size"],
                F.array_append(selected, recipient["unit"]),
            )
            return F.when(mass >= recipient["size"], selected_state).otherwise(
                build_state(recipient, mass, selected)
            )

        # Move the residual's mass to its maximum or minimum, with odds that preserve its expected value.
        max_mass = F.least(mass, acc["size"])
        min_mass = F.greatest(mass - candidate["size"], F.lit(0))
        uniform_draw = (
            F.xxhash64(F.lit(level), acc["unit"], candidate["unit"]) / 2.0**64 + 0.5
        )
        acc_gains_mass = uniform_draw * (max_mass - min_mass) < acc["mass"] - min_mass
        return F.when(acc_gains_mass, transfer_mass(acc, candidate)).otherwise(
            transfer_mass(candidate, acc)
        )

    first_unit = F.col(units_column)[0]
    empty_selection = F.array().cast("array<long>")
    remaining_units = F.slice(units_column, 2, F.size(units_column))
    return F.aggregate(
        remaining_units,
        build_state(first_unit, first_unit["mass"], empty_selection),
        apply_pivotal_step,
    )
