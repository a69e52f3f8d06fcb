"""Test bin lookup by the leading bits of a value, using synthetic values."""

import numpy as np

from tillguard.models import binning


def test_prefix_lookup_matches_binary_search_with_few_fallbacks(monkeypatch):
    rng = np.random.default_rng(1)
    searchsorted = np.searchsorted
    search_sizes = []
    edges = np.sort(
        [-3.5, 0, 1e-9, 2.0**-8, 0.5, 2.0**32, 1e15, *rng.uniform(0, 300, 200)]
    )
    boundary_values = [edges, np.nextafter(edges, np.inf), np.nextafter(edges, -np.inf)]
    values = np.hstack(
        [*boundary_values, [-0.0, -1e300, 1e300], rng.uniform(0, 300, 50_000)]
    )
    lookup_table = binning._bins_by_prefix(edges)

    def searchsorted_spy(sorted_values, targets):
        search_sizes.append(len(targets))
        return searchsorted(sorted_values, targets)

    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    assert (
        binning._assign_bins(edges, lookup_table, values).tolist()
        == searchsorted(edges, values).tolist()
    )
    assert sum(search_sizes) < len(values) / 8
