"""An n-gram language model over a full corpus, stored as a sharded Elias-Fano trie.

``corpus`` encodes texts as blocks of word ids, and ``model`` trains on and scores those blocks::

    vocabulary = build_vocabulary(training_docs, "/models/news")
    model = train(encode(training_docs, vocabulary), vocabulary)
    scores = score(encode(other_docs, vocabulary), model)

No word or n-gram is pruned, and neither the vocabulary nor the trie is ever broadcast or held by one
task: lookups are routed to the task that has memory-mapped the relevant file in the model directory.
"""
