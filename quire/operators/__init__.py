"""DataFrame -> DataFrame operators for chapters, names, lengths, pairs, features, the forest and events."""
