"""SentencePiece encoding and decoding for BPE models."""
