"""Tests that the shuffle delivers each item exactly once, using far fewer payloads than there are task pairs."""

import numpy as np
import pytest

from claimrisk.llm.delivery import PayloadShuffle, Load, unpack_table


@pytest.mark.parametrize(
    ("targets", "spans"),
    [(1, [1]), (1_024, [1]), (1_025, [33, 1]), (10**7, [216**2, 216, 1])],
    ids=str,
)
def test_shuffle_uses_fewest_rounds_with_balanced_fan_out(targets, spans):
    assert PayloadShuffle(targets, 1_024).spans == spans


def test_intermediate_rounds_merge_payloads_and_preserve_sender_order(spark):
    num_tasks, items_per_task = 8, 40

    def generate_payloads(batches):
        item_ids = np.arange(items_per_task)
        for sender in (
            sender for batch in batches for sender in batch["id"].to_pylist()
        ):
            yield Load.of_table(
                np.stack(
                    [item_ids % num_tasks, np.full(items_per_task, sender), item_ids]
                )
            )

    payloads = (
        PayloadShuffle(num_tasks, fan_out=3)
        .parcels(spark.range(0, num_tasks, 1, num_tasks), generate_payloads)
        .collect()
    )
    assert (
        len(payloads) <= 3 * num_tasks
        and sum(row["items"] for row in payloads) == num_tasks * items_per_task
    )
    for target in range(num_tasks):
        _, senders, item_ids = unpack_table(
            [row.parcel for row in payloads if row.target == target]
        )
        assert all(
            item_ids[senders == sender].tolist()
            == [*range(target, items_per_task, num_tasks)]
            for sender in range(num_tasks)
        )
