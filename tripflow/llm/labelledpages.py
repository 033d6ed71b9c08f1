"""Small labelled pages that the main-text classifier is trained on.

All pages are made up. The text of each block that belongs to the main text begins with +.
"""

LABELLED_PAGES = (
    """<html><head><title>Harbour</title></head><body>
    <nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li></ul></nav>
    <div class="ad">Two nights by the sea for the price of one, book today.</div>
    <article><h1>+Harbour opens again</h1><p>+The old harbour opened on Monday after two years of repairs.</p>
    <p>+Boats came.</p><p>+The <a href="/council">council</a> paid for the new pier, the lights and a long wall that
    keeps the winter storms away from the market square behind it.</p></article>
    <footer>&copy; Harbour Times. All rights reserved. Printed in town since 1921 by the same family.</footer></body></html>""",
    """<body><header><a href="/">The Valley Post</a> Weather: rain later</header>
    <div class="cookie-notice">We use cookies to make this site work and to see how it is used.</div>
    <main><h1>+Apples are late</h1><p>+Growers expect a small harvest this year.</p><ul><li>+Less sun</li>
    <li>+More rain than in any spring since the station began to measure it</li></ul>
    <aside><h2>Also read</h2><p><a href="/pears">Pears are early</a></p><p>Our gardener answers letters on Friday.</p></aside>
    <p>+Prices will rise.</p></main>
    <section id="comments"><h3>Comments</h3><p>I planted three trees and all of them are fine, so who knows.</p>
    <p>Same here</p></section><footer><a href="/about">About</a> <a href="/jobs">Jobs</a></footer></body>""",
    """<body><div id="menu"><a href="/a">Start</a> <a href="/b">Shop</a></div><div class="sidebar"><p>Opening hours: nine to
    five, and on market days until the last customer has left.</p></div>
    <div class="post"><h2>+A short walk</h2><p>+We left at dawn.</p><p>+By noon the path had reached the ridge, and from there
    one could see both lakes, the mill and the road that we would take home.</p><form>Your mail address for our letter
    <input name="m"></form><p>+It rained.</p></div><div class="newsletter">Get our letter every week, free of charge.</div></body>""",
    """<body><p><a href="/">Home</a> | <a href="/maps">Maps</a> | <a href="/help">Help</a></p>
    <h1>+How to sharpen a knife</h1><p>+Wet the stone and hold the blade at a low angle, then draw it towards you slowly.</p>
    <p>+Turn the blade after ten strokes and repeat the same on the other side until the edge is even.</p>
    <p>+Wipe it dry.</p><p>+Never leave the stone in the sun, because it will crack and then has to be thrown away.</p>
    <p><a href="/forks">Forks</a></p><p><a href="/spoons">Spoons and ladles</a></p><p><a href="/top">Back to top</a></p></body>""",
    """<body><table><tr><td><a href="/1">Older</a></td><td><a href="/2">Newer</a></td></tr></table>
    <div><p>+The library closes at six from next week, as the evening courses have moved to the school.</p>
    <p>+Books can be returned at the side door at any time, also on Sundays and holidays.</p></div>
    <div class="related"><p>The school has a new head, who comes from the north and likes to sing.</p></div>
    <div class="share"><a href="/s">Share</a> this</div></body>""",
    """<body><p>Menu</p><p><a href="/f">Fishing</a></p><p><a href="/h">Hunting</a></p><p>Today</p>
    <p><a href="/r">River levels and tides</a></p>
    <p>+The trout are back in the upper river, and so are the people who wait for them on the bridge.</p>
    <p>+Licences cost the same as last year and are sold at the mill and in the post office next to it.</p>
    <p>+Good luck to all of them.</p><p>+The season ends in the first week of October, unless the water gets too warm.</p>
    <p><a href="/c">Contact</a></p><p>Town Print 2019</p><p><a href="/i">Imprint</a></p></body>""",
    """<body><div class="banner">This is a long advert for a very good bank, which lends money to anybody who asks for it
    before noon and never wants it back sooner than in thirty years from now.</div><nav>All pages of this site in one long
    list that nobody has ever read to its end, although it is quite good and took a whole summer to write.</nav>
    <p>+The bridge will be painted green, as the council decided last night after a short and friendly talk.</p>
    <p>+Work starts in May.</p><div class="comments"><p>I have lived next to this bridge for forty years and it was always red,
    so I don't see why it has to be green now, but nobody ever asks me.</p><p>Green is fine with me.</p></div>
    <aside>Our readers also like the long story about the ferry, which used to cross the river where the bridge is now.</aside>
    <footer>Everything on this page belongs to the paper and may not be copied, printed or read aloud in public places without
    a letter that says so, signed by the editor.</footer></body>""",
    """<body><div class="ad">Sale!</div><article><h1>+Rain</h1><p>+Drops.</p><p>+On the roof.</p><p>+Again.</p><p>+And again,
    all night.</p><p>+Then</p><p>+nothing.</p></article><div class="ad">Umbrellas</div></body>""",
    """<body><div role="banner">News</div><main><p>+No.</p><p>+Not yet.</p><p>+The train left an hour ago.</p><p>+Wait.</p>
    <ul><li>+Tea</li><li>+Bread</li></ul></main><footer>2020</footer></body>""",
    """<body><div class="layout has-sidebar header-fixed"><div class="site-header"><a href="/">The Miller</a> Flour since
    1870</div><article class="post comments-open"><header class="entry-header"><h1>+The wheel turns</h1><p>+By our own
    reporter</p></header><p>+The mill has a new wheel, made of oak from the wood behind the church.</p><p>+It turns.</p>
    <footer class="entry-footer">Filed under mills, wheels and everything else that goes round in our valley.</footer></article>
    <div class="site-sidebar"><p>Bread is baked on Tuesdays, and whoever comes early may watch and taste.</p></div></div></body>""",
    """<body><div class="wrapper no-sidebar"><h1>+Snow on the pass</h1><p>+The road over the pass is closed until the plough has
    been there twice.</p><p>+Take the train.</p><div class="social-links">Follow the road service wherever you like to read
    about snow.</div></div></body>""",
)
