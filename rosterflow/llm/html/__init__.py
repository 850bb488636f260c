"""Extract the main text of web pages by classifying each block with a bidirectional LSTM."""
