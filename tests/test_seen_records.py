"""Landing copies in the keyed join of the streams, on made-up records."""

import pandas as pd
from contractflow.streaming.keyed import BAD_CUSTOMER, BAD_ORDER, ORDER, SeenRecords


class State(dict):
    """Stands in for the map state of one bucket."""

    getValue, updateValue = dict.get, dict.__setitem__


def test_copies_count_once_in_any_call():
    state = State()

    def first(*records):
        seen = SeenRecords(state)
        rows = seen.first(pd.DataFrame(records, columns=["side", "partition", "offset"]))
        again = seen.first(pd.DataFrame(records, columns=["side", "partition", "offset"]))
        seen.store()
        assert again.empty
        return [tuple(r) for r in rows.itertuples(index=False)]

    far = 2**40 + 65_535
    assert first((ORDER, 0, 5), (ORDER, 1, 5), (ORDER, 0, 5), (ORDER, 0, far)) == [(ORDER, 0, 5), (ORDER, 1, 5), (ORDER, 0, far)]
    assert first((ORDER, 0, far), (ORDER, 0, far + 1), (ORDER, 0, 4)) == [(ORDER, 0, far + 1), (ORDER, 0, 4)]
    # Records of both topics may have the same place.
    assert first((BAD_ORDER, 0, 5), (BAD_CUSTOMER, 0, 5), (ORDER, 0, 4)) == [(BAD_ORDER, 0, 5), (BAD_CUSTOMER, 0, 5)]
    assert len(state) == 6
