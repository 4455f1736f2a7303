"""Test array serialisation and the shuffle stages that aggregate partial counts."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tallywise.plans.partials import pack, plan_shuffle_stages, unpack


@given(
    st.lists(
        arrays(
            st.sampled_from(["u1", "i1", "u2", "i4", "i8", "u8"]), st.integers(0, 20)
        ),
        max_size=4,
    )
)
def test_pack_unpack_round_trip(columns):
    result = unpack(pack(*columns))
    assert [(array.dtype, array.tolist()) for array in result] == [
        (array.dtype, array.tolist()) for array in columns
    ]


@pytest.mark.parametrize(
    ("senders", "fan", "count"),
    [(0, 4, 1), (4, 4, 1), (5, 4, 2), (1000, 10, 3), (900, 256, 2)],
)
def test_shuffle_stages_route_each_key_to_one_group_with_bounded_fan_in(
    senders, fan, count
):
    stages = plan_shuffle_stages(senders, fan)
    assert len(stages) == count and stages[-1].buckets >= senders
    keys = range(0, 4000, 7)
    assignments = {(sender, sender, key) for sender in range(senders) for key in keys}
    for stage in stages:
        senders_by_group = defaultdict(set)
        next_assignments = set()
        for sender, source_group, key in assignments:
            target_group = stage.group(source_group, key % stage.buckets)
            senders_by_group[target_group].add(sender)
            next_assignments.add((target_group, stage.team(target_group), key))
        assert max(map(len, senders_by_group.values()), default=0) <= fan
        assignments = next_assignments
    assert len(assignments) == len(keys) * bool(senders)
