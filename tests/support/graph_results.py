"""Brute-force reference implementations of the graph jobs. Each link is an edge ``(referrer, referred, referral_id)``."""

from __future__ import annotations

from collections import defaultdict


def chain_roots(links):
    referrers = _build_referrer_map(links)
    for code in _get_customer_codes(links):
        chain = _get_referral_chain(code, referrers)
        yield code, referrers.get(code), *(
            (None, None) if chain[-1] in referrers else (chain[-1], len(chain) - 1)
        )


def downlines(links):
    referrers = _build_referrer_map(links)
    descendant_depths = defaultdict(list)
    for code in referrers:
        for depth, ancestor in enumerate(_get_referral_chain(code, referrers)[1:], 1):
            descendant_depths[ancestor].append(depth)
    return [
        (code, depths.count(1), len(depths), max(depths))
        for code, depths in descendant_depths.items()
    ]


def networks(links):
    adjacency = _build_adjacency(
        [*links, *((dst, src, referral_id) for src, dst, referral_id in links)]
    )
    unvisited = _get_customer_codes(links)
    while unvisited:
        component = _find_reachable_nodes(unvisited.pop(), adjacency)
        unvisited -= component
        component_id = min(component)
        yield from ((code, component_id, len(component)) for code in component)


def rings(links):
    adjacency = _build_adjacency(links)
    reachable_from = {
        code: _find_reachable_nodes(code, adjacency)
        for code in _get_customer_codes(links)
    }
    for code, reachable in reachable_from.items():
        if (
            len(
                component := [
                    node for node in reachable if code in reachable_from[node]
                ]
            )
            > 1
        ):
            yield code, min(component), len(component)


def influence(links):
    customers = _get_customer_codes(links)
    referrers = _build_adjacency(
        (dst, src, referral_id) for src, dst, referral_id in links
    )
    scores = {code: 1 / len(customers) for code in customers}
    for _ in range(20):
        contributions = dict.fromkeys(
            customers,
            sum(scores[code] / len(scores) for code in scores if not referrers[code]),
        )
        for code, score in scores.items():
            for referrer in referrers[code]:
                contributions[referrer] += score / len(referrers[code])
        scores = {
            code: 0.15 / len(customers) + 0.85 * contribution
            for code, contribution in contributions.items()
        }
    return scores


def _get_customer_codes(links) -> set[int]:
    return {code for link in links for code in link[:2]}


def _build_referrer_map(links) -> dict[int, int]:
    return {
        referred: referrer
        for referrer, referred, _ in sorted(links, key=lambda link: -link[2])
    }


def _get_referral_chain(code: int, referrers: dict[int, int]) -> list[int]:
    chain = {code: None}
    while (code := referrers.get(code)) is not None and code not in chain:
        chain[code] = None
    return list(chain)


def _build_adjacency(links) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst, _ in links:
        adjacency[src].add(dst)
    return adjacency


def _find_reachable_nodes(start: int, adjacency: dict[int, set[int]]) -> set[int]:
    visited, frontier = {start}, {start}
    while (
        frontier := {neighbour for node in frontier for neighbour in adjacency[node]}
        - visited
    ):
        visited |= frontier
    return visited
