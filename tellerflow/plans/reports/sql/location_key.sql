-- An expression: a location without outer spaces and with a to z in upper case.
translate(trim(location, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
