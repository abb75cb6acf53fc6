import numpy as np

from caseatlas.llm.tasks import WorkerCache, split_by_size


def test_split_by_size_covers_all_items_including_oversized():
    sizes = np.array([4, 4, 4, 50, 1, 1])
    assert [sizes[batch].tolist() for batch in split_by_size(sizes, 10)] == [
        [4, 4, 4],
        [50],
        [1, 1],
    ]
    assert list(split_by_size(sizes[:0], 10)) == []


def test_worker_cache_evicts_entry_unused_for_one_batch():
    cache = WorkerCache()
    entry = cache.get(list, "ab")
    cache.drop_if_unused()
    assert cache.get(list, "ab") is entry
    cache.drop_if_unused()
    cache.drop_if_unused()
    assert cache.get(list, "ab") is not entry
