"""Tests that compare fuzzy duplicate detection and entity resolution with brute-force results."""

from collections import Counter, defaultdict
from itertools import combinations

from hireledger.queries import audits, feed
from tests import plain
from tests.helpers import row_multiset


def test_similar_names_match_pairwise_comparison(spark, data_dir):
    blocks = defaultdict(list)
    for id_, name, ts, department_id, job_id in sorted(
        plain.read_hires_with_timestamps(data_dir)
    ):
        if not plain.is_blank(name):
            blocks[ts.date(), department_id, job_id].append((id_, plain.folded(name)))
    expected = Counter(
        (id_a, id_b, day)
        for (day, *_), hires in blocks.items()
        for (id_a, name_a), (id_b, name_b) in combinations(hires, 2)
        if plain.is_one_edit_apart(name_a, name_b)
    )
    assert row_multiset(audits.similar_hire_names(spark, data_dir)) == expected


def test_identity_clusters_match_reference_connected_components(spark, data_dir):
    edges = []
    for seq, _, _, id_text, name, datetime_text, *_ in plain.read_feed_records(
        data_dir
    ):
        edges.append((("seq", seq), ("seq", seq)))
        if (id_ := plain.integer(id_text)) is not None:
            edges.append((("seq", seq), ("id", id_)))
        if not plain.is_blank(name) and (ts := plain.hire_time(datetime_text)):
            edges.append((("seq", seq), ("person", (plain.folded(name), ts))))

    expected = Counter()
    for cluster in plain.components(edges):
        seqs = [value for node_type, value in cluster if node_type == "seq"]
        cluster_stats = (
            min(seqs),
            len(seqs),
            sum(node_type == "id" for node_type, _ in cluster),
        )
        expected.update((seq, *cluster_stats) for seq in seqs)
    assert row_multiset(feed.hire_identity_clusters(spark, data_dir)) == expected
