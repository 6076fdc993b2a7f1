"""Extract the main text of web pages with a conditional random field over their text blocks."""
