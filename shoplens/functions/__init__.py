"""Column-level building blocks: hashing, text normalisation, marks, prices."""
