"""Segment transfer tables agree with deciding the segment from each entry state.

Command lists are generated at random over a few users so that holds,
releases by the holder and cancels by others all occur often.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rentflow.operators.transitions import CarState, segment_transfer

USERS = ["ann", "bob", "cy", None]
commands = st.lists(st.tuples(st.booleans(), st.sampled_from(USERS)), max_size=40)


def run_from(entry_held, entry_user, cmds):
    state = CarState(True if entry_held else None, entry_user if entry_held else None, None, None, None)
    last = None
    for i, (reserve, user) in enumerate(cmds):
        outcome, _, _ = state.step(i, reserve, user, f"m{i}", i, -1)
        if outcome in ("RESERVED", "RELEASED"):
            last = i
    return state.flag is True, state.renter if state.flag is True else None, last


@settings(max_examples=300, deadline=None)
@given(commands)
def test_transfer_table_matches_direct_run(cmds):
    reserves = [r for r, _ in cmds]
    users = [u for _, u in cmds]
    table = segment_transfer(reserves, users, [f"m{i}" for i in range(len(cmds))], list(range(len(cmds))))
    rows = {(h, u): (eh, eu, acc) for h, u, eh, eu, acc in table}
    entries = [(False, None)] + [(True, u) for u in USERS]
    for held, user in entries:
        want_held, want_user, want_last = run_from(held, user, cmds)
        if (held, user) in rows:
            eh, eu, acc = rows[(held, user)]
            got_last = None if acc is None else acc[4]
            assert (eh, eu if eh else None, got_last) == (want_held, want_user, want_last)
        else:
            # Only a held entry whose holder never cancels may be left out: it passes through unchanged.
            assert held and not any((not r) and u == user for r, u in cmds)
            assert (want_held, want_user, want_last) == (True, user, None)
