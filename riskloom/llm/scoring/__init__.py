"""Score texts with language models fit on the corpus: a context-mixing byte model and a unigram baseline."""
