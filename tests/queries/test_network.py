"""Test the network queries against single-machine graph algorithms."""

from collections import Counter

import pytest

from tests import brute_force
from tests.support import collect_sorted, fetch_sql_rows, write_catalog
from waxledger.queries import network
from waxledger.queries.sql_terms import IS_MAIN_CREDIT


@pytest.fixture
def links(data_dir):
    return [
        row[:3]
        for row in sorted(fetch_sql_rows(data_dir, network.ARTIST_COLLABORATIONS_SQL))
    ]


def with_group_sizes(group_by_artist: dict[int, int]) -> list[tuple]:
    sizes = Counter(group_by_artist.values())
    return sorted(
        (artist, group, sizes[group]) for artist, group in group_by_artist.items()
    )


def test_connected_components(spark, data_dir, links):
    self_loops = fetch_sql_rows(
        data_dir,
        f"SELECT artist_id, artist_id FROM release_artist WHERE {IS_MAIN_CREDIT}",
    )
    assert collect_sorted(
        network.artist_components(spark, data_dir)
    ) == with_group_sizes(brute_force.components(links + self_loops))


def test_pagerank(spark, data_dir, links):
    adjacency = brute_force.build_adjacency(links)
    assert collect_sorted(network.artist_pagerank(spark, data_dir)) == [
        (artist, len(adjacency[artist]), pytest.approx(score, rel=1e-7, abs=0))
        for artist, score in brute_force.pagerank(links).items()
    ]


def test_hop_distances(spark, data_dir):
    credits_sql = "SELECT DISTINCT release_id, artist_id FROM release_artist WHERE release_id NOT NULL AND artist_id <> 194"
    credits = fetch_sql_rows(data_dir, credits_sql)
    release_counts = Counter(artist for _, artist in credits)
    source = min(
        release_counts,
        key=lambda artist: (-release_counts[artist], artist),
        default=None,
    )
    graph = brute_force.build_adjacency(
        (f"release {release}", artist) for release, artist in credits
    )
    distances = brute_force.hops(graph, source)
    expected = [
        (artist, source, distances[artist] // 2 if artist in distances else None)
        for artist in sorted(release_counts)
    ]
    assert collect_sorted(network.artist_hop_distances(spark, data_dir)) == expected


def test_communities(spark, data_dir, links):
    actual = collect_sorted(network.artist_communities(spark, data_dir))
    community_by_artist = {artist: group for artist, group, _ in actual}
    intra_community_edges = [
        (a, b) for a, b, _ in links if community_by_artist[a] == community_by_artist[b]
    ]
    self_loops = [(artist, artist) for artist in brute_force.build_adjacency(links)]
    assert actual == with_group_sizes(
        brute_force.components(intra_community_edges + self_loops)
    )
    if links:
        assert brute_force.modularity(
            links, community_by_artist
        ) >= 0.85 * brute_force.louvain_modularity(links)


def test_hub_artist_does_not_merge_all_bands_into_one_community(spark, tmp_path):
    members = range(1000, 1300)
    band_credits = [(member // 5, member, 0) for member in members]
    duet_credits = [
        (10 * member + offset, artist, 0)
        for member in members
        for offset in (1, 2)
        for artist in (1, member)
    ]
    catalog_dir = write_catalog(
        tmp_path, {"release_artist": band_credits + duet_credits}
    )
    edges = [
        row[:3]
        for row in fetch_sql_rows(catalog_dir, network.ARTIST_COLLABORATIONS_SQL)
    ]
    community_by_artist = dict(
        collect_sorted(
            network.artist_communities(spark, catalog_dir), "artist_id", "community_id"
        )
    )
    assert brute_force.modularity(
        edges, community_by_artist
    ) >= 0.85 * brute_force.louvain_modularity(edges)
