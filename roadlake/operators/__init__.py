"""DataFrame -> DataFrame building blocks: cleaning, marts, evaluation, sketches, model."""
