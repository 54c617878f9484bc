SELECT tab, messages FROM live_board
