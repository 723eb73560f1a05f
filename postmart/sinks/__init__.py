"""Publishing tables: appends, atomic replacement of a set of marts, and merges."""
