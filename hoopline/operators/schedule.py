"""Connected components of the schedule graph. Records and ratings are comparable only within one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions import named_columns
from hoopline.operators.skew import Slices
from hoopline.storage import checkpoint, scratch_tables


def _add_leader(
    df: DataFrame, slices: Slices, leaders: DataFrame, output_column: str
) -> DataFrame:
    """Add the leader of the ``slices`` key node as ``output_column``, defaulting to the node itself."""
    (node_column,) = slices.keys
    lookup = leaders.selectExpr(f"node AS {node_column}", "leader AS _leader")
    joined = slices.join(df, lookup, "left")
    return joined.selectExpr(
        *df.columns, f"coalesce(_leader, {node_column}) AS {output_column}"
    )


def _build_edges(pairs: DataFrame) -> DataFrame:
    undirected_edges = pairs.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return undirected_edges.distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among it and its neighbours."""

    def build_sort_key(node_column: str) -> str:
        return f"struct(xxhash64({seed}, {node_column}) AS draw, {node_column} AS name)"

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            *named_columns(
                leader=f"least(min({build_sort_key('neighbour')}), {build_sort_key('node')}).name"
            )
        )
    )


def _contract_edges(edges: DataFrame, edge_count: int, leaders: DataFrame) -> DataFrame:
    """Replace the endpoints of materialized edges with their leaders; drop self-loops and duplicates."""
    with_leaders = _add_leader(
        edges, Slices.of(edges, ["a"], ["b"], edge_count), leaders, "a_leader"
    )
    with_leaders = _add_leader(
        with_leaders, Slices.of(edges, ["b"], ["a"], edge_count), leaders, "b_leader"
    )
    return _build_edges(with_leaders.selectExpr("a_leader AS a", "b_leader AS b"))


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each node that shares an edge ``(a, b)`` with another node to its component's ``leader``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each pass merges every node into
    the member of its neighbourhood with the lowest hash and keeps only the edges between merged
    nodes. A constant fraction of nodes is eliminated per pass, so even a long path graph takes a
    logarithmic number of passes, each over less data than the last.
    """
    with scratch_tables(pairs.sparkSession) as store:
        edges, contractions = store(_build_edges(pairs)), []
        while edge_count := edges.count():
            leaders = store(_select_leaders(edges, seed=len(contractions)))
            edges = store(_contract_edges(edges, edge_count, leaders))
            contractions.append((leaders, 2 * edge_count))

        # Walk the contractions in reverse to propagate each final leader back to the original nodes.
        components = edges.selectExpr("a AS node", "b AS leader")
        for leaders, max_nodes in reversed(contractions):
            leader_slices = Slices.of(leaders, ["leader"], ["node"], max_nodes)
            resolved = _add_leader(leaders, leader_slices, components, "final")
            components = resolved.selectExpr("node", "final AS leader")
        return checkpoint(components)


def find_schedule_groups(games: DataFrame) -> DataFrame:
    """Return each team with its group's id (smallest abbreviation), team count and game count."""
    matchups = games.selectExpr("home_team_abbrev AS a", "away_team_abbrev AS b")
    # Attribute each game only to its first non-null team to avoid double counting within a group.
    game_counts = matchups.selectExpr(
        "stack(2, a, 1, b, IF(a IS NULL, 1, 0)) AS (node, games)"
    )
    members = checkpoint(
        game_counts.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*named_columns(games="sum(games)"))
        .join(find_connected_components(matchups), "node", "left")
        .selectExpr("node AS team", "games", "coalesce(leader, node) AS leader")
    )
    groups = members.groupBy("leader").agg(
        *named_columns(
            group_id="min(team)", group_teams="count(*)", group_games="sum(games)"
        )
    )
    joined = Slices.of(members, ["leader"], ["team"]).join(members, groups)
    return joined.selectExpr("team", "group_id", "group_teams", "group_games")
