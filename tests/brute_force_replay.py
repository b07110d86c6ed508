"""Brute-force, one-request-at-a-time replay of a catalogue batch, for tests."""

from __future__ import annotations


def replay(books: list[tuple], changes: list[tuple]):
    """Return (final snapshot dict, history rows) by applying requests one by one.

    ``books`` rows are (id, title, author, genre); ``changes`` rows are
    (seq, op, id, title, author, genre).
    """
    table = {b[0]: (b[1], b[2], b[3]) for b in books}
    versions = {i: [[1, t, a, g, 0, None]] for i, (t, a, g) in table.items()}

    def start(i, t, a, g, seq):
        vs = versions.setdefault(i, [])
        if vs and vs[-1][5] is None:
            vs[-1][5] = seq
        vs.append([len(vs) + 1, t, a, g, seq, None])

    for seq, op, i, t, a, g in sorted(changes, key=lambda r: r[0]):
        if op == "new":
            i = (max(table) if table else 0) + 1
            table[i] = (t or "", a or "", g)
            start(i, *table[i], seq)
        elif i is None:
            continue
        elif op == "put":
            table[i] = (t or "", a or "", g)
            start(i, *table[i], seq)
        elif op == "edit":
            if i in table and t is not None and t != "":
                _, a0, g0 = table[i]
                table[i] = (t, a0, g0)
                start(i, *table[i], seq)
        elif op == "delete":
            if i in table:
                del table[i]
                versions[i][-1][5] = seq
    hist = [(i, *v) for i, vs in versions.items() for v in vs]
    return table, hist
