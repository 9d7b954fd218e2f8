"""Table operators: profiling, cleaning, sampling, roll-ups and evaluation."""
