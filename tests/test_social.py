"""Test graph algorithms against brute force, with and without links too large to expand pairwise."""

import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from playtrace.social import communities as propagation
from playtrace.social import neighbours, queries
from playtrace.social.communities import communities
from playtrace.social.duels import (
    extract_duels,
    fit_bradley_terry,
    with_loser_win_probability,
)
from playtrace.social.exposure import churn_exposure
from playtrace.social.groups import find_connected_components, find_nearest_sources
from playtrace.social.influence import page_rank
from playtrace.social.links import PlayGraph
from tests.made_up import make_event, make_events_df, make_df, write_game_data
from tests.support import assert_rows, rows

_rng = random.Random(11)
LINKS = {
    **{f"chain{n}": [f"c{n:02}", f"c{n + 1:02}"] for n in range(9)},
    **{
        f"party{n}": [f"p{_rng.randrange(70)}" for _ in range(n % 4 + 1)]
        for n in range(45)
    },
    **{
        f"crowd{n}": [f"p{m}" for m in _rng.sample(range(40), 8 + 4 * n)]
        for n in range(3)
    },
    "code points": ["ﬁ", "\U0001d518", None],
    None: ["alone", "also alone"],
}
MEMBERSHIPS = [
    (account, link) for link, accounts in LINKS.items() for account in accounts
]
ACCOUNTS = sorted({account for account, _ in MEMBERSHIPS} - {None})
NEIGHBOURS = {
    account: {
        other
        for link, members in LINKS.items()
        if link and account in members
        for other in members
    }
    - {account, None}
    for account in ACCOUNTS
}


def make_graph(spark, memberships, **options) -> PlayGraph:
    log_df = make_df(spark, memberships, "actor_account_id string, link_id string")
    return PlayGraph(log_df, **options)


def reference_distances(source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for account in queue:
        for neighbour in NEIGHBOURS[account] - distances.keys():
            distances[neighbour] = distances[account] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_match_breadth_first_search(spark):
    expected = [
        (a, min(reference_distances(a)), len(reference_distances(a))) for a in ACCOUNTS
    ]
    assert_rows(find_connected_components(make_graph(spark, MEMBERSHIPS * 2)), expected)


def test_nearest_source_is_found_at_any_distance(spark):
    sources = ["c00", "p3", "p41", "p7", "alone", "not in the log"]
    expected = [
        (
            a,
            *min(
                (
                    (hops, b)
                    for b, hops in reference_distances(a).items()
                    if b in sources
                ),
                default=(None, None),
            ),
        )
        for a in ACCOUNTS
    ]
    sources_df = make_df(
        spark, [(account,) for account in sources], "actor_account_id string"
    )
    assert_rows(
        find_nearest_sources(make_graph(spark, MEMBERSHIPS), sources_df), expected
    )


def test_hops_to_churner_uses_churned_accounts_as_sources(spark, tmp_path):
    log = [
        make_event(account, 0, "Mine", link_id=link)
        for account, link in ["a1", "b1", "b2", "c2"]
    ]
    labels = [("a", "1", None), ("c", "1", None), ("c", "0", None)]
    data_dir = write_game_data(tmp_path, action_log=log, churn_labels=labels)
    assert_rows(
        queries.hops_to_churner(spark, data_dir),
        [("a", 0, "a"), ("b", 1, "a"), ("c", 2, "a")],
    )


@pytest.mark.parametrize("max_party_size", [32, 4])
def test_page_rank_matches_exact_solution(spark, max_party_size):
    vertices = [account for account in ACCOUNTS if NEIGHBOURS[account]]
    transition_matrix = np.array(
        [
            [(a in NEIGHBOURS[b]) / len(NEIGHBOURS[b]) for b in vertices]
            for a in vertices
        ]
    )
    exact_ranks = np.linalg.solve(
        np.eye(len(vertices)) - 0.85 * transition_matrix, np.full(len(vertices), 0.15)
    )
    graph = make_graph(spark, MEMBERSHIPS, max_party_size=max_party_size)
    assert {account: metrics for account, *metrics in rows(page_rank(graph))} == {
        account: [
            len(NEIGHBOURS[account]),
            pytest.approx(rank / len(vertices), rel=0.005),
        ]
        for account, rank in zip(vertices, exact_ranks)
    }


@pytest.mark.parametrize("ordinary_crowds", [0, 2, 7])
def test_neighbours_are_deduplicated_across_large_links(
    spark, monkeypatch, ordinary_crowds
):
    monkeypatch.setattr(neighbours, "MAX_ORDINARY_CROWDS", ordinary_crowds)
    churn = {account: len(account) % 2 for account in ACCOUNTS[::3]}
    records = [(account, str(label)) for account, label in churn.items()]
    labels_df = make_df(spark, records, "actor_account_id string, churn_yn string")
    exposure_df = churn_exposure(
        make_graph(spark, MEMBERSHIPS, max_party_size=2), labels_df
    )
    assert_rows(
        exposure_df.drop("churned_share"),
        [
            (
                a,
                churn.get(a),
                len(adjacent),
                len(adjacent & churn.keys()),
                sum(churn.get(b, 0) for b in adjacent),
            )
            for a, adjacent in NEIGHBOURS.items()
            if adjacent
        ],
    )


def test_extract_duels_requires_one_winner_and_one_loser(spark):
    outcomes_by_link = {
        "plain": [("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 1)],
        "two winners": [("a", 1), ("c", 1), ("b", 2)],
        "no loser": [("a", 1)],
        "self": [("a", 1), ("a", 2)],
    }
    log = [
        make_event(account, 0, "DuelEnd(PC)", code, link_id=link)
        for link, outcomes in outcomes_by_link.items()
        for account, code in outcomes
    ]
    assert_rows(extract_duels(make_events_df(spark, log)), [("plain", "a", "b")])


def test_bradley_terry_expected_wins_match_observed_wins(spark):
    rng = random.Random(12)
    duels = [tuple(rng.sample("abcdefghij", 2)) for _ in range(60)]
    duels += (
        [("champion", "a")] * 25 + [("x", "y"), ("y", "x")] * 40 + [("x", "y")] * 30
    )
    duels += [(f"rung {n}", f"rung {n + 1}") for n in range(4)] * 20
    rating_rows = rows(
        fit_bradley_terry(make_df(spark, duels, "winner string, loser string"))
    )
    ratings = {account: rating for account, _, _, rating in rating_rows}
    wins, losses = (Counter(duel[side] for duel in duels) for side in (0, 1))
    assert ratings.keys() == wins.keys() | losses.keys()
    for account, win_count, loss_count, account_rating in rating_rows:
        assert (win_count, loss_count) == (wins[account], losses[account])
        win_probs = [
            account_rating / (ratings[a] + ratings[b])
            for a, b in duels
            if account in (a, b)
        ]
        assert 2 * account_rating / (account_rating + 1) + sum(
            win_probs
        ) == pytest.approx(win_count + 1, rel=0.01)


def test_defeats_are_bucketed_by_loser_win_probability(spark, tmp_path):
    log = []
    for n, (winner, loser) in enumerate(
        [("strong", "weak")] * 20 + [("weak", "strong")] * 2
    ):
        log.append(make_event(winner, 100 * n, "DuelEnd(PC)", 1, link_id=f"duel {n}"))
        log += [make_event(loser, 100 * n, "DuelEnd(PC)", 2, link_id=f"duel {n}")] * 2
    log += [make_event("strong", offset, "LeaveWorld") for offset in (5, 2010, 2110.5)]
    log.append(make_event("weak", 100, "LeaveWorld"))
    result_df = queries.upset_tilt_rate(
        spark, write_game_data(tmp_path, action_log=log)
    )
    assert_rows(result_df, [(0.0, 0.2, 20, 1, 0.05), (0.8, 1.0, 2, 1, 0.5)])


@pytest.mark.parametrize("max_party_size", [32, 4])
def test_bridged_cliques_form_separate_communities(spark, max_party_size):
    cliques = [[f"{name}{n}" for n in range(4)] for name in "abc"]
    links = {f"{clique[0]} raid {n}": clique for clique in cliques for n in range(3)}
    links |= {
        "bridge": ["a0", "b0"],
        "festival": [name for clique in cliques for name in clique],
    }
    memberships = [
        (account, link) for link, members in links.items() for account in members
    ]
    graph = make_graph(spark, memberships, max_party_size=max_party_size)
    accounts_by_label = defaultdict(list)
    for account, label in rows(communities(graph)):
        accounts_by_label[label].append(account)
    assert sorted(accounts_by_label.values()) == cliques


def test_communities_report_churn_and_tilt(spark, tmp_path):
    log = [make_event(account, 0, "Die", link_id="band") for account in "abc"]
    log += [make_event("a", 1, "LeaveWorld"), make_event("alone", 0, "Mine")]
    data_dir = write_game_data(
        tmp_path, action_log=log, churn_labels=[("a", "1", None), ("b", "0", None)]
    )
    expected = [(account, "a", 3, 2, 0.5, 1 / 3) for account in "abc"]
    expected.append(("alone", "alone", 1, 0, None, 0.0))
    assert_rows(queries.play_communities(spark, data_dir), expected)


def test_guild_forms_one_community_regardless_of_raid_size(spark):
    rng = random.Random(13)
    memberships = [
        (f"guild {size} player {member}", f"guild {size} raid {raid}")
        for size in (32, 33)
        for raid in range(30)
        for member in rng.sample(range(60), size)
    ]
    community_sizes = Counter(
        (a[:8], label) for a, label in rows(communities(make_graph(spark, memberships)))
    )
    assert sorted(community_sizes.values()) == [60, 60]


def test_label_with_most_total_votes_wins_without_leading_any_link(spark):
    links = {f"r raid {n}": ["r0", "r1", "r2"] for n in range(4)}
    for n, (left, right) in enumerate(["ab", "cd", "ef"]):
        links |= {
            f"{c} raid {m}": [f"{c}0", f"{c}1"] for c in (left, right) for m in range(3)
        }
        links[f"meeting {n}"] = [
            "guest",
            f"{left}0",
            f"{left}1",
            f"{right}0",
            f"{right}1",
            f"r{n}",
        ]
    memberships = [
        (account, link) for link, members in links.items() for account in members
    ]
    labels = dict(rows(communities(make_graph(spark, memberships))))
    assert {a for a in labels if labels[a] == labels["guest"]} == {
        "guest",
        "r0",
        "r1",
        "r2",
    }


def spark_hash(*values: bytes) -> int:
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return (digest + 2**63) % 2**64 - 2**63


def reference_label_propagation(links: list[list[str]]) -> dict[str, int]:
    link_counts = Counter(account for link in links for account in link)
    labels, use_all_labels = {
        account: spark_hash(account.encode()) for account in link_counts
    }, False
    for step in range(propagation.MAX_STEPS):
        votes = defaultdict(Counter)
        for link in links:
            weights = {
                a: 55_440 // (len(link) - 1) * (55_440 // link_counts[a]) for a in link
            }
            link_votes = sum(
                (Counter({labels[a]: weights[a]}) for a in link), Counter()
            )
            ranked_labels = [
                label
                for _, label in sorted(
                    zip(link_votes.values(), link_votes), reverse=True
                )
            ]
            for a in link:
                for label in {
                    labels[a],
                    *(ranked_labels if use_all_labels else ranked_labels[:2]),
                }:
                    votes[a][label] += link_votes[label] - weights[a] * (
                        label == labels[a]
                    )
        best_labels = {
            a: max((n, b == labels[a], b) for b, n in votes[a].items())[2]
            for a in labels
        }
        if best_labels == labels and use_all_labels:
            break
        use_all_labels |= best_labels == labels
        sort_keys = {
            b: spark_hash(struct.pack("<i", step // 2), struct.pack("<q", b))
            for b in labels.values()
        }
        labels |= {
            a: b
            for a, b in best_labels.items()
            if (sort_keys[b] > sort_keys[labels[a]]) == step % 2
        }
    return labels


def test_skipping_converged_accounts_does_not_change_labels(spark):
    rng = random.Random(16)
    links = [
        [f"p{m}" for m in rng.sample(range(30), size)]
        for size in [2, 2, 2, 3, 4, 6] * 3
    ]
    memberships = [
        (a, f"link {n}") for n, link in enumerate(links + links[:5]) for a in link
    ]
    result_df = communities(make_graph(spark, memberships, max_party_size=4))
    assert dict(rows(result_df)) == reference_label_propagation(links + links[:5])


def test_label_propagation_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(propagation, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        communities(make_graph(spark, MEMBERSHIPS))


def test_overlapping_raids_are_not_expanded_into_pairs(spark):
    rng = random.Random(14)
    memberships = [
        (f"p{n}", f"raid {r}") for n in range(2000) for r in rng.sample(range(60), 3)
    ]
    edge_dfs = neighbours.NeighbourAggregator(make_graph(spark, memberships))._legs
    assert sum(edge_df.count() for edge_df in edge_dfs) < 10 * len(memberships)


def test_loser_win_probability_is_unbiased_for_random_outcomes(spark):
    rng = random.Random(15)
    duels = [(f"duel {n}", *map(str, rng.sample(range(1000), 2))) for n in range(1500)]
    scored_df = with_loser_win_probability(
        make_df(spark, duels, "link_id string, winner string, loser string")
    )
    win_probs = np.array([row.chance for row in scored_df.collect()])
    assert len(win_probs) == len(duels)
    assert win_probs.mean() == pytest.approx(0.5, abs=0.02)
    assert (win_probs < 0.4).mean() == pytest.approx((win_probs > 0.6).mean(), abs=0.06)
