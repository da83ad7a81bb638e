"""Baskets, bundle supports and the user graph over a stream of visits ``(user_id, business_id)``."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from affinity.functions.expressions import named, ordered_pair
from affinity.operators.baskets import (
    normalize_itemsets,
    containing_baskets,
    itemset_support,
    large_baskets,
)
from affinity.operators.graph import cooccurrence_graph
from affinity.operators.relational import drop_null_ids
from affinity.operators.setjoins import probing_members
from affinity.operators.sets import shared_members, side, with_sizes
from affinity.plans.concurrency import run_concurrently
from affinity.plans.skew import skew_join
from affinity.plans.stored import Table, store
from affinity.sources.lookup import LookupTable
from affinity.sources.versioned import AppendTable, KeyedTable
from affinity.streaming.job import StreamJob


class LargeBasketsStream(StreamJob):
    """Upserts ``(user_id, user_rows, business_ids)`` for each user with more than ``more_than`` visits."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, more_than: int):
        super().__init__(path)
        schema = "user_id string, user_rows bigint, business_ids array<string>"
        self._table = KeyedTable(
            spark, f"{path}/baskets", schema, ["user_id"], expire=True
        )
        self._more_than = more_than

    def prepare(self, stream: DataFrame) -> DataFrame:
        baskets = large_baskets(stream, "user_id", "business_id", self._more_than)
        return baskets.toDF("user_id", "user_rows", "business_ids")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    def expired_paths(self) -> list[str]:
        return self._table.expired_paths()


class _HistoryStream(StreamJob):
    """Base job that stores deduplicated visits indexed by user, with the first-seen batch id in ``since``.

    A batch reads only the files that contain its own keys, so its cost does not grow with the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self._baskets = LookupTable(
            spark, f"{path}/by_user", "id string, member string, since bigint", "id"
        )
        self._history = [self._baskets]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_ids(stream).selectExpr(
            "user_id AS id", "business_id AS member"
        )

    def expired_paths(self) -> list[str]:
        return [path for table in self._history for path in table.expired_paths()]

    def _touched(self, batch_df: DataFrame, batch_id: int) -> tuple[Table, Table]:
        """Return all visits of the users in a batch, and the subset first seen in that batch."""
        visits = batch_df.selectExpr("id", "member", f"{batch_id}L AS since")
        if batch_id:
            incoming = store(visits)
            visits = incoming.df.union(self._baskets.look_up(incoming, before=batch_id))
        first_seen = visits.groupBy("id", "member").agg(*named(since="min(since)"))
        user_visits = store(first_seen, new=f"count_if(since = {batch_id})")
        return user_visits, replace(
            user_visits.where(f"since = {batch_id}"), rows=user_visits.stats["new"]
        )


class BundleSupportStream(_HistoryStream):
    """Incrementally maintains ``(bundle_id, support)`` for a fixed set of bundles with unique ids.

    Each bundle is indexed by its rarest business, as estimated from the first batch; a basket without that business
    cannot contain the bundle. Later batches therefore fetch only the bundles indexed by businesses in the affected
    baskets, and write only support deltas. Their cost does not grow with the number of bundles, even if every bundle
    includes the same very popular business.
    """

    def __init__(self, spark: SparkSession, path: str, bundles: DataFrame):
        super().__init__(spark, path)
        support_ddl = "bundle_id bigint, support bigint"
        index_ddl = "member string, bundle_id bigint, itemset array<string>"
        self._supports = LookupTable(
            spark, f"{path}/supports", support_ddl, "bundle_id", summed="support"
        )
        self._filed = LookupTable(spark, f"{path}/bundles", index_ddl, "member")
        self._history += [self._supports, self._filed]
        self._bundles = normalize_itemsets(
            bundles.select("bundle_id", "business_ids"), "business_ids"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        visits, new_visits = self._touched(batch_df, batch_id)
        tasks = [
            partial(self._baskets.append, new_visits, batch_id),
            partial(self._count, visits, new_visits, batch_id),
        ]
        if not batch_id:
            tasks.append(partial(self._file_bundles, visits))
        run_concurrently(new_visits.spark, *tasks)

    def read(self) -> DataFrame:
        if self._supports.next_batch() == 0:
            return self._bundles.selectExpr("bundle_id", "0L AS support")
        return self._supports.read()

    def _file_bundles(self, visits: Table) -> None:
        """Index each bundle by its business with the fewest visitors and bundles. This only affects performance."""
        exploded = self._bundles.selectExpr(
            "bundle_id", "posexplode(itemset) AS (place, member)", "itemset"
        )
        counts = store(
            exploded.select("member")
            .union(visits.df.select("member"))
            .groupBy("member")
            .count()
        )
        members = exploded.selectExpr(
            "bundle_id", "member", "IF(place = 0, itemset, NULL) AS itemset"
        )
        agg_exprs = named(
            member="min_by(member, (count, member))", itemset="max(itemset)"
        )
        self._filed.append(
            store(
                skew_join(members, counts, ["member"])
                .groupBy("bundle_id")
                .agg(*agg_exprs)
            ),
            0,
        )

    def _count(self, visits: Table, new_visits: Table, batch_id: int) -> None:
        baskets = visits.select("member AS id", "id AS member")
        if not batch_id:
            self._supports.append(
                store(itemset_support(self._bundles, baskets).drop("itemset")), batch_id
            )
            return
        matches = containing_baskets(
            self._filed.look_up(visits, before=1).drop("member"), baskets
        )
        # A basket contains a bundle for the first time if and only if at least one of the matching visits is new.
        support_deltas = (
            matches.selectExpr("bundle_id", "basket", "explode(itemset) AS id")
            .join(
                new_visits.select("member AS id", "id AS basket").joinable,
                ["id", "basket"],
                "left_semi",
            )
            .groupBy("bundle_id")
            .agg(*named(support="count(DISTINCT basket)"))
        )
        self._supports.append(store(support_deltas), batch_id)


class UserGraphStream(_HistoryStream):
    """Appends one ``(src, dst)`` edge per pair of users when they first share ``min_shared`` businesses.

    A new edge requires a new visit, so two users who are both absent from a batch are never paired. Visits and visitor
    counts are also indexed by business, so candidate pairs are generated from each user's least popular businesses.
    """

    def __init__(self, spark: SparkSession, path: str, min_shared: int):
        super().__init__(spark, path)
        self._edges = AppendTable(
            spark, f"{path}/edges", "src string, dst string", expire=True
        )
        self._visitors = LookupTable(
            spark, f"{path}/by_business", "member string, id string", "member"
        )
        popularity_ddl = "member string, holders bigint"
        self._popularity = LookupTable(
            spark, f"{path}/popularity", popularity_ddl, "member", summed="holders"
        )
        self._history += [self._visitors, self._popularity]
        self._min_shared = min_shared

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        visits, new_visits = self._touched(batch_df, batch_id)
        deltas = (
            new_visits,
            new_visits,
            new_visits.aggregate("member", holders="count(*)"),
        )
        run_concurrently(
            new_visits.spark,
            *(
                partial(table.append, delta, batch_id)
                for table, delta in zip(self._history, deltas)
            ),
        )
        if batch_id:
            self._edges.write(self._new_edges(visits, batch_id), batch_id)
        else:
            self._edges.write(
                cooccurrence_graph(visits.select("id", "member"), self._min_shared),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._edges.read()

    def expired_paths(self) -> list[str]:
        return super().expired_paths() + self._edges.expired_paths()

    def _new_edges(self, visits: Table, batch_id: int) -> DataFrame:
        popularity = visits.derive(
            self._popularity.look_up(visits, before=batch_id + 1)
        )
        flagged_visits = visits.select("id", "member", f"since = {batch_id} AS is_new")
        probes = store(probing_members(flagged_visits, popularity, self._min_shared))
        visitors = self._visitors.look_up(
            probes, before=batch_id + 1
        ).withColumnRenamed("id", "id_2")
        candidates = skew_join(visitors, side(probes, 1, ["member"]), ["member"]).where(
            "id_1 != id_2"
        )
        pairs = store(candidates.selectExpr(*ordered_pair("id_1", "id_2")).distinct())

        endpoints = pairs.like(
            pairs.df.selectExpr("explode(array(id_1, id_2)) AS id"), times=2
        )
        baskets = self._baskets.look_up(endpoints, before=batch_id + 1)
        baskets = store(
            baskets.selectExpr("id", "member", f"since < {batch_id} AS value")
        )
        shared = shared_members(with_sizes(pairs.df, baskets), baskets).groupBy(
            *named(src="id_1", dst="id_2")
        )
        counts = shared.agg(
            *named(now="count(*)", before="count_if(value_1 AND value_2)")
        )
        return counts.where(
            f"before < {self._min_shared} AND now >= {self._min_shared}"
        )
